"""Deterministic pseudorandom values derived from a seed and a row's key columns.

Unlike ``rand()`` and ``uuid()``, these do not depend on partitioning, so a task retried after
executor loss produces identical rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    translate,
    xxhash64,
)

from fleetwake.functions.columns import ColumnOrName

_MANTISSA_BITS = 53


class SeededRandom:
    """Hash-based generator of per-row random values. Each label gives an independent sample."""

    def __init__(self, seed: str, key_columns: Sequence[str]):
        self._seed = seed
        self._identity = key_columns

    def _inputs(self, label: str) -> list[Column]:
        return [lit(f"{self._seed}:{label}"), *(col(name) for name in self._identity)]

    def _bits(self, label: str, n_bits: int) -> Column:
        return shiftrightunsigned(xxhash64(*self._inputs(label)), 64 - n_bits)

    def uniform(self, label: str, low: float, high: float) -> Column:
        """Sample uniformly between ``low`` and ``high``."""
        return low + self._bits(label, _MANTISSA_BITS) / 2.0**_MANTISSA_BITS * (
            high - low
        )

    def choice(self, label: str, options: Sequence[str]) -> Column:
        """Select one of the options uniformly at random."""
        index = floor(self.uniform(label, 0, len(options))).cast("int")
        return get(lit(list(options)), index)

    def hex_digits(self, label: str, n_digits: int) -> Column:
        """Generate ``n_digits`` lowercase hex digits, up to a maximum of 32."""
        return substring(md5(concat_ws(":", *self._inputs(label))), 1, n_digits)


def format_uuid4(digits: ColumnOrName) -> Column:
    """Format 32 lowercase hex digits as a version 4 UUID, preserving 122 of the input bits."""
    variant = translate(substring(digits, 17, 1), "0123456789abcdef", "89ab" * 4)
    return concat_ws(
        "-",
        substring(digits, 1, 8),
        substring(digits, 9, 4),
        concat(lit("4"), substring(digits, 14, 3)),
        concat(variant, substring(digits, 18, 3)),
        substring(digits, 21, 12),
    )
