"""Key-based operations that a standard join does not cover: null-safe joins and flag counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull

from fleetwake.functions.columns import all_of


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def count_flags_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Count the true values in every non-key column of ``dfs``, for each non-null key.

    Aggregating the union replaces a full outer join of per-DataFrame counts. It needs a single
    shuffle, and partial aggregation reduces hot keys before that shuffle.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    counts = (count_if(name).alias(name) for name in unioned.columns if name != key)
    return unioned.filter(isnotnull(key)).groupBy(key).agg(*counts)
