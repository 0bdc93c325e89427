"""Deduplicates runs of consecutive lines across a corpus by winnowing over line hashes.

Consecutive lines are hashed into n-grams, and the minimum hash in each window is selected as a
fingerprint (Schleimer, Wilkerson and Aiken, 2003). A window spans a whole run, so identical runs
are guaranteed to share a fingerprint. Runs of a few long lines, such as a copied paragraph, use
separate, narrower windows. Only positions with a duplicate fingerprint are extended in both
directions into runs. Each run is then compared with its first occurrence rather than pairwise, so
a passage shared by a million documents costs a million rows.

The search shuffles only hashes. Text is shuffled once, to join with the line numbers to delete.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    btrim,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline,
    isnull,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetwake.functions.columns import or_zero
from fleetwake.llm.frames import (
    document_key,
    indices,
    key_by_document,
    let,
    aggregate_for_skew_join,
)
from fleetwake.sources.workspace import save

MIN_LINES = 3
MIN_CHARS = 200

_PADDING = " \t\r"


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    count_as: str | None = None,
    min_chars: int | None = MIN_CHARS,
) -> DataFrame:
    """Return every row with duplicate runs of lines removed from its ``text``.

    A line is removed if it belongs to a run of non-blank lines that also occurs earlier and has
    at least ``min_lines`` lines or ``min_chars`` characters (None disables the character rule).
    Occurrences are ordered by ``doc_id``, then by position in the document. Null ids sort first,
    and a hash of the text breaks ties between documents. Lines are split on ``\\n`` and trimmed of
    spaces, tabs and carriage returns before being compared and measured. Blank lines inside a
    removed run are also removed.

    Null and empty texts are unchanged, and a text with all lines removed becomes empty. Rows with
    the same id and text count as one document and get the same result. Other columns pass through.
    If ``count_as`` is set, that column is added or replaced with the number of removed lines.
    """
    deleted_lines = (
        find_repeated_runs(docs, min_lines, min_chars)
        .select("doc", explode(sequence("first_line", "last_line")).alias("line"))
        .groupBy("doc")
        .agg(collect_set("line").alias("deleted"))
    )
    deduped = let(
        split("row.text", "\n"), lambda lines: _remove_lines(lines, col("deleted"))
    )
    text = when(isnull("deleted"), col("row.text")).otherwise(deduped)
    row = col("row").withField("text", text)
    if count_as:
        row = row.withField(count_as, or_zero(array_size("deleted")))
    return (
        key_by_document(docs)
        .join(deleted_lines, "doc", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int | None = MIN_CHARS
) -> DataFrame:
    """Return ``doc``, ``first_line`` and ``last_line`` (0-based) for each previously seen run.

    A longer match is reported as overlapping runs of up to ``min_lines`` lines, since each may
    have its first occurrence in a different location.
    """
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    shapes = [_RunShape(min_lines)]
    if min_chars is not None:
        shapes += [_RunShape(n_lines, min_chars) for n_lines in range(1, min_lines)]
    runs = _find_candidate_runs(docs, shapes)
    location = struct("doc", "first_line")
    first_seen = aggregate_for_skew_join(
        runs, ["run"], origin=F.min(location), n=count("*")
    ).filter("n > 1")
    duplicates = runs.join(first_seen, "run").filter(location > col("origin"))
    return duplicates.select("doc", "first_line", "last_line")


def _find_candidate_runs(docs: DataFrame, shapes: list["_RunShape"]) -> DataFrame:
    """Return the candidate runs around every fingerprint that occurs more than once."""
    lines = save(
        docs.select(document_key().alias("doc"), _line_metadata("text").alias("lines"))
    )
    line_arrays = lines.rows.select(
        "doc",
        col("lines.hash").alias("hashes"),
        col("lines.number").alias("numbers"),
        col("lines.n_chars").alias("lengths"),
    )
    # Materialize the result: winnowing is the costliest step and feeds both sides of the next join.
    winnowed = concat(*(shape.winnowed() for shape in shapes))
    fingerprints = save(line_arrays.select("doc", inline(winnowed)))
    duplicates = aggregate_for_skew_join(
        fingerprints.rows, ["fingerprint"], n=count("*")
    ).filter("n > 1")
    seeds = fingerprints.rows.join(duplicates, "fingerprint", "semi").groupBy("doc")
    seeds = seeds.agg(collect_set("position").alias("positions"))

    extended = concat(*(shape.extended() for shape in shapes))
    runs = save(line_arrays.join(seeds, "doc").select("doc", inline(extended)))
    for table in (lines, fingerprints):
        table.discard()
    return runs.rows


def _line_metadata(text_col: str) -> Column:
    """Return the line number, hash and length of each non-blank line."""
    lines = transform(
        transform(split(text_col, "\n"), lambda line: btrim(line, lit(_PADDING))),
        lambda line, number: struct(
            number.alias("number"),
            xxhash64(line).alias("hash"),
            length(line).alias("n_chars"),
        ),
    )
    return F.filter(lines, lambda line: line["n_chars"] > 0)


@dataclass(frozen=True)
class _RunShape:
    """Column expressions for runs of ``n_lines`` lines with at least ``min_chars`` characters."""

    n_lines: int
    min_chars: int = 0

    @property
    def gram_lines(self) -> int:
        return (self.n_lines + 1) // 2

    @property
    def window(self) -> int:
        return self.n_lines - self.gram_lines + 1

    def winnowed(self) -> Column:
        """Return the ``position`` and ``fingerprint`` of the minimum n-gram hash in each run."""

        def hash_gram(start: Column) -> Column:
            # Salt with n_lines so a line selected for two shapes doesn't match itself.
            return xxhash64(
                F.slice("hashes", start + 1, self.gram_lines), lit(self.n_lines)
            )

        def winnow(grams: Column) -> Column:
            def argmin(start: Column) -> Column:
                hashes = F.slice(grams, start + 1, self.window)
                return start + array_position(hashes, array_min(hashes)).cast("int") - 1

            positions = array_distinct(
                transform(self._starts(indices(size(grams))), argmin)
            )
            return transform(
                positions,
                lambda i: struct(i.alias("position"), grams[i].alias("fingerprint")),
            )

        return let(
            transform(indices(size("hashes") - self.gram_lines + 1), hash_gram), winnow
        )

    def extended(self) -> Column:
        """Extend the seed ``positions`` in both directions into all runs that contain them."""
        line_numbers = col("numbers")
        start_ranges = transform(
            "positions", lambda i: sequence(i - self.window + 1, i)
        )
        return transform(
            self._starts(array_distinct(flatten(start_ranges))),
            lambda start: struct(
                F.slice("hashes", start + 1, self.n_lines).alias("run"),
                line_numbers[start].alias("first_line"),
                line_numbers[start + self.n_lines - 1].alias("last_line"),
            ),
        )

    def _starts(self, positions: Column) -> Column:
        """Filter ``positions`` to valid start positions for a run of this shape."""

        def meets_min_chars(start: Column) -> Column:
            lengths = F.slice("lengths", start + 1, self.n_lines)
            return (
                aggregate(lengths, lit(0), lambda total, n: total + n) >= self.min_chars
            )

        in_bounds = F.filter(
            positions, lambda i: i.between(0, size("hashes") - self.n_lines)
        )
        return F.filter(in_bounds, meets_min_chars) if self.min_chars else in_bounds


def _remove_lines(lines: Column, deleted_indices: Column) -> Column:
    remaining_indices = array_except(indices(size(lines)), deleted_indices)
    return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")
