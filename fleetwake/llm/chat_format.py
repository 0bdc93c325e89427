"""Format conversations as training samples with loss masks, using any chat template.

A template is treated as a black-box function from a list of ``(role, text)`` to a string.
Rendering successively longer prefixes of a conversation and comparing consecutive outputs locates
each turn and detects whether the template rewrites its earlier output.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from fleetwake.functions.columns import floor_div
from fleetwake.llm.kernels.turn_spans import Template, Turn, locate_part

TURNS_PER_PART = 128

_OFFSET_FIELDS = dict.fromkeys(["start", "stop", "text_start", "text_stop"], pa.int32())
_FORMATTED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string()} | _OFFSET_FIELDS)),
        "rewrites_history": pa.bool_(),
    }
)


def escape(text: str) -> str:
    """Escape ``&``, ``<`` and ``>`` so the text cannot contain a ``tagged_turns`` marker."""
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return text.replace("&gt;", ">").replace("&lt;", "<").replace("&amp;", "&")


def tagged_turns(turns: Sequence[Turn]) -> str:
    """Render each turn as ``<turn role>text</turn>`` plus a newline (the default template)."""
    return "".join(
        f"<turn {escape(role)}>{escape(text)}</turn>\n" for role, text in turns
    )


def parse_tagged_turns(formatted: str) -> list[Turn]:
    """Parse the output of ``tagged_turns`` back into turns."""
    matches = re.findall("<turn ([^>]*)>([^<]*)</turn>\n", formatted)
    return [(unescape(role), unescape(text)) for role, text in matches]


def format_conversations(
    turns: DataFrame,
    template: Template = tagged_turns,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``(conv_id, turn, role, text)`` as one sample per ``conv_id`` and ``part``.

    Each sample contains its ``text``, the role and spans of its ``turns``, the ``loss_spans``
    covering the text of the ``loss_roles``, and ``rewrites_history``. Spans are half-open code point
    offsets. If the template rewrites history, only the text spans are known, and any text that the
    template omits gets an empty span.

    ``part`` is a turn's rank in its conversation divided by ``turns_per_part``, so a very long
    conversation is split across samples and tasks without truncation. Each part is rendered with
    the previous part and the next turn as context, so prefixes are compared across part boundaries
    and the template's header and footer are emitted once. A part is rendered in isolation only if
    its history is rewritten. The template never receives context older than the previous part.

    Turns are ordered by turn number (nulls last), role and text, and duplicate rows are kept. A
    null role or text is treated as empty, rows with a null id form one conversation, and other
    columns are ignored.
    """

    def render_part(context: list[dict]) -> dict:
        own_indices = [i for i, turn in enumerate(context) if turn["is_own"]]
        messages = [(turn["role"], turn["text"]) for turn in context]
        return locate_part(template, messages, own_indices[0], own_indices[-1] + 1)

    def render_batch(samples: pa.Array) -> pa.Array:
        return pa.array(
            (render_part(sample.as_py()) for sample in samples), _FORMATTED_TYPE
        )

    own_part = floor_div("rank", turns_per_part)
    starts_new_part = (col("rank") % turns_per_part == 0) & (own_part > 0)
    has_next_part = (own_part + 1) * turns_per_part < col("n_turns")
    parts = array(
        when(starts_new_part, own_part - 1), own_part, when(has_next_part, own_part + 1)
    )
    exploded = _rank_turns(turns, turns_per_part).withColumn(
        "part", explode(array_compact(parts))
    )
    turn = struct("rank", "role", "text", (col("part") == own_part).alias("is_own"))
    samples = exploded.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn)).alias("said")
    )
    formatted = arrow_udf(render_batch, from_arrow_type(_FORMATTED_TYPE))("said")
    loss_turns = F.filter("turns", lambda span: span["role"].isin(*loss_roles))
    loss_spans = transform(
        loss_turns,
        lambda span: struct(
            span["text_start"].alias("start"), span["text_stop"].alias("stop")
        ),
    )
    return (
        samples.select("conv_id", "part", formatted.alias("formatted"))
        .select("conv_id", "part", "formatted.*")
        .withColumn("loss_spans", loss_spans)
    )


def _rank_turns(turns: DataFrame, bucket_width: int) -> DataFrame:
    """Return each turn with its zero-based ``rank`` and its conversation's ``n_turns``.

    Turns are sorted within buckets of consecutive turn numbers, so only a conversation's bucket
    counts have to be processed in a single task.
    """
    role, text = (coalesce(make_valid_utf8(name), lit("")) for name in ("role", "text"))
    turn = struct("turn", role.alias("role"), text.alias("text"))
    bucket_key = struct("conv_id", floor_div("turn", bucket_width).alias("number"))
    buckets = turns.select(bucket_key.alias("lot"), turn.alias("turn")).groupBy("lot")
    conv_window = Window.partitionBy("lot.conv_id")
    running_count = F.sum("count").over(
        conv_window.orderBy(asc_nulls_last("lot.number"))
    )
    offsets = buckets.count().select(
        "lot",
        (running_count - col("count")).alias("n_before"),
        F.sum("count").over(conv_window).alias("n_turns"),
    )
    indexed = buckets.agg(sort_array(collect_list("turn")).alias("said")).join(
        offsets, "lot"
    )
    indexed = indexed.select(
        "lot", "n_before", "n_turns", posexplode("said").alias("at", "turn")
    )
    rank = col("n_before") + col("at")
    return indexed.select(
        "lot.conv_id", rank.alias("rank"), "n_turns", "turn.role", "turn.text"
    )
