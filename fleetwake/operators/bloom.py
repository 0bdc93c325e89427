"""A split-block Bloom filter stored as a DataFrame, so it need not fit on a single machine.

Each value sets eight bits within one 256-bit block. The filter is built by grouping by block
index and probed by joining on it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from fleetwake.functions.columns import all_of
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.slices import Transform, unchanged

# Gives a false positive rate of about 1 in 2,500.
BITS_PER_VALUE = 20

_WORDS = ("word_0", "word_1", "word_2", "word_3")
_BLOCK_BITS = 64 * len(_WORDS)


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter from a column's non-null values, with one row per non-empty block."""
    values = df.filter(isnotnull(column)).select(column)
    n_distinct = values.agg(approx_count_distinct(column)).first()[0]
    n_blocks = max(1, math.ceil(n_distinct * BITS_PER_VALUE / _BLOCK_BITS))
    word_aggs = (bit_or(mask).alias(word) for word, mask in _bit_masks(column).items())
    blocks = values.groupBy(_block_index(column, n_blocks).alias("block")).agg(
        *word_aggs
    )
    return blocks.withColumn("n_blocks", lit(n_blocks).cast("long"))


def with_membership(
    source: DataFrame,
    column: str,
    bloom_filter: DataFrame,
    spread_by: Sequence[str],
    prepare: Transform = unchanged,
) -> DataFrame:
    """Return ``prepare(source)`` with ``is_member``, which is true for every value in the filter.

    ``spread_by`` lists the columns used for salting. They should vary across rows that share a
    frequent value.
    """
    first_block = bloom_filter.select("n_blocks").first()
    block_index = _block_index(column, first_block.n_blocks if first_block else 1)

    def prepare_probes(df: DataFrame) -> DataFrame:
        return prepare(df).withColumn("block", block_index)

    blocks = bloom_filter.drop("n_blocks")
    joined = lookup_join(source, blocks, ["block"], "left", spread_by, prepare_probes)
    all_bits_set = all_of(
        col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks(column).items()
    )
    return joined.withColumn("is_member", coalesce(all_bits_set, lit(False))).drop(
        "block", *_WORDS
    )


def _block_index(column: str, n_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(n_blocks))


def _bit_masks(column: str) -> dict[str, Column]:
    """Return a mask per word, with two bit positions taken from 6-bit chunks of a second hash."""
    second_hash = xxhash64(lit("bits"), column)

    def build_bit_mask(chunk_index: int) -> Column:
        bit_position = (
            shiftrightunsigned(second_hash, 6 * chunk_index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("long"), bit_position)

    return {
        word: build_bit_mask(2 * i).bitwiseOR(build_bit_mask(2 * i + 1))
        for i, word in enumerate(_WORDS)
    }
