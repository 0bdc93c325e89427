"""SentencePiece encoding and decoding with DataFrame operations.

Each word's substrings are joined to the piece table, the resulting lattice edges are grouped by
word, and ``aggregate`` reduces them to the best path. This is expensive, so it runs once per
distinct word in the corpus. Documents are packed into compressed blocks: each block looks up its
distinct words once, and its token ids are assembled from the lookup results.
"""

import base64
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    element_at,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from fleetwake.functions.columns import pushdown_barrier
from fleetwake.llm.frames import let, limit_arrow_batches
from fleetwake.llm.kernels import pieces
from fleetwake.llm.piece_model import PieceModel
from fleetwake.session import parallelism
from fleetwake.sources.workspace import materialize

# Each word explodes into dozens of edges, so use more tasks than the input size suggests.
_TASKS_PER_PARTITION = 2
_SHARDS_PER_TASK = 4
# A path step is encoded as _FIRST_STEP + (position << _ID_BITS) + id, so it sorts after any merge.
_FIRST_STEP = 2**62
_ID_BITS = 32


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row's full ``text`` into ``token_ids``, replacing that column if it exists.

    The ids match the SentencePiece library, with two differences: a literal U+2581 is encoded as
    bytes rather than treated as a space, and without byte fallback each unknown character
    produces its own unknown id. Null or empty text produces no ids, invalid UTF-8 becomes U+FFFD,
    and duplicate rows are preserved. A span longer than ``pieces.MAX_LATTICE_BYTES`` with no split
    point, such as one repeated letter, falls back to the library inside the task.
    """
    limit_arrow_batches(docs.sparkSession)
    n_tasks = _TASKS_PER_PARTITION * parallelism(docs.sparkSession)
    n_shards = _SHARDS_PER_TASK * n_tasks
    spelling = model.spelling()
    docs = docs.drop("token_ids").withColumn("text", make_valid_utf8("text"))
    # Rename columns temporarily: mapInArrow parses a dot in a name as a nested field path.
    original_columns = docs.columns
    docs = docs.toDF(
        *(
            name if name == "text" else f"_{i}"
            for i, name in enumerate(original_columns)
        )
    )
    # Sort deterministically so a retried task builds the same blocks, even after a shuffle.
    docs = docs.sortWithinPartitions(
        xxhash64(*(col(c).cast("string") for c in docs.columns))
    )
    blocks = docs.mapInArrow(pieces.pack_blocks, "block binary, rows binary")
    blocks = blocks.repartition(n_tasks, "block")
    requests = blocks.mapInArrow(
        lambda batches: pieces.request_words(batches, spelling, n_shards),
        "block binary, shard long, words string",
    ).repartition(n_tasks, "shard")

    # Reference every column here too, so both consumers of the requests reuse one shuffle.
    requested_words = when(isnotnull("block"), split("words", pieces.SEPARATOR))
    words = requests.select(
        col("shard").alias("home"), explode(requested_words).alias("word")
    )
    encoded_words = encode_words(words.distinct(), model)
    responses = requests.groupBy("shard").cogroup(encoded_words.groupBy("home"))
    responses = responses.applyInArrow(
        pieces.answer_requests, "block binary, shard long, ids binary"
    )

    schema = StructType(
        [*docs.schema, StructField("token_ids", ArrayType(IntegerType()))]
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, ids: pieces.assemble_token_ids(block, ids, spelling, n_shards),
        schema,
    ).toDF(*original_columns, "token_ids")


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of the best lattice path for each distinct, non-empty ``word``."""
    spark = words.sparkSession
    # Safe to broadcast: the table is bounded by the vocabulary size, not the corpus size.
    piece_table = broadcast(
        materialize(spark.createDataFrame(model.edges()).coalesce(1))
    )
    start, stop = col("start"), col("stop")
    starts = sequence(greatest(stop - model.longest_piece, lit(0)), stop - 1)
    substrings = (
        words.withColumn("stop", explode(sequence(lit(1), length("word"))))
        .withColumn("start", explode(starts))
        .withColumn("piece", substring("word", start + 1, stop - start))
    )
    edges = substrings.join(piece_table, "piece", "left")
    edges = edges.filter(isnotnull("id") | (stop == start + 1))
    step = _FIRST_STEP + start * 2**_ID_BITS + coalesce("id", lit(model.unknown_id))
    default_cost = (
        array().cast("array<long>") if model.is_bpe else lit(model.unknown_cost)
    )
    edge = struct(
        stop, start, step.alias("step"), coalesce("cost", default_cost).alias("cost")
    )
    lattices = edges.select(*words.columns, pushdown_barrier(edge=edge)).groupBy(
        *words.columns
    )
    lattices = lattices.agg(sort_array(collect_list("edge")).alias("edges"))
    steps = _viterbi(col("edges"), model)
    ids = flatten(
        transform(
            steps, lambda path_step: _step_token_ids(path_step - _FIRST_STEP, model)
        )
    )
    return lattices.select(*words.columns, ids.alias("ids"))


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token ids to text. A null array decodes to an empty string.

    Control ids and null ids are skipped, the unknown id and invalid UTF-8 bytes become U+FFFD,
    and an id outside the vocabulary fails the job.
    """
    surfaces_json = json.dumps(
        [base64.b64encode(surface).decode() for surface in model.surfaces()]
    )
    surfaces = from_json(lit(surfaces_json), "array<binary>").cast("array<string>")
    decoded = array_join(transform(token_ids, lambda piece_id: surfaces[piece_id]), "")
    decoded = make_valid_utf8(coalesce(decoded, lit("")))
    if not model.adds_leading_space:
        return decoded
    return let(decoded, lambda text: substr(text, text.startswith(" ").cast("int") + 1))


def _viterbi(edges: Column, model: PieceModel) -> Column:
    """Return the steps of the lowest-cost path by relaxing edges sorted by end position.

    A BPE path is a single sorted array of merges and steps, which also serves as its cost.
    """

    def extend_path(path: Column, edge: Column) -> Column:
        if not model.is_bpe:
            return _path_struct(
                path["cost"] + edge["cost"], array_append(path["steps"], edge["step"])
            )
        merges = transform(edge["cost"], lambda merge: merge + edge["start"])
        merged = sort_array(flatten(array(merges, path)))
        is_single_char = edge["stop"] == edge["start"] + 1
        return array_append(when(is_single_char, path).otherwise(merged), edge["step"])

    def relax_edge(best_paths: Column, edge: Column) -> Column:
        best_to_stop = least(
            get(best_paths, edge["stop"]), extend_path(best_paths[edge["start"]], edge)
        )
        is_new_stop = size(best_paths) == edge["stop"]
        finalized_paths = when(is_new_stop, best_paths).otherwise(
            F.slice(best_paths, 1, edge["stop"])
        )
        return array_append(finalized_paths, best_to_stop)

    empty_steps = array().cast("array<long>")
    initial_path = empty_steps if model.is_bpe else _path_struct(lit(0.0), empty_steps)
    best_path = aggregate(
        edges, array(initial_path), relax_edge, lambda acc: element_at(acc, -1)
    )
    return (
        F.filter(best_path, lambda x: x >= _FIRST_STEP)
        if model.is_bpe
        else best_path["steps"]
    )


def _path_struct(cost: Column, steps: Column) -> Column:
    return struct(cost.alias("cost"), steps.alias("steps"))


def _step_token_ids(step: Column, model: PieceModel) -> Column:
    """Return a step's token ids, using byte fallback for unknown characters when available."""
    piece_id = (step % 2**_ID_BITS).cast("int")
    if model.first_byte_id is None:
        return array(piece_id)
    char_hex = F.hex(substring("word", shiftright(step, _ID_BITS).cast("int") + 1, 1))
    byte_ids = transform(
        regexp_extract_all(char_hex, lit("(..)")),
        lambda byte: conv(byte, 16, 10).cast("int") + model.first_byte_id,
    )
    return when(piece_id == model.unknown_id, byte_ids).otherwise(array(piece_id))
