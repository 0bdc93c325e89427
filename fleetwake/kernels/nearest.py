"""Narrows a task's positions down to those that can be among the nearest to some targets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Far above the rounding of a dot product of unit vectors, so that no near tie is decided here.
_MARGIN = 1e-13


def shortlist_batches(
    batches: Iterator[pa.RecordBatch], targets: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Pair each target with the ``k`` nearest rows, and their ties, of each ``slot`` in a batch.

    Rows and targets have the unit vector ``x``, ``y``, ``z``, and the rows are sorted by slot.
    """
    axes = ["x", "y", "z"]
    aims = np.column_stack(targets.select(axes).columns)
    targets = targets.drop_columns(axes)
    for batch in batches:
        places = np.column_stack(batch.select(axes).columns)
        starts = np.flatnonzero(np.diff(batch["slot"].to_numpy())) + 1
        pairs = []
        for rows in np.split(np.arange(len(batch)), starts):
            closeness = aims @ places[rows].T
            last_place = max(0, len(rows) - k)
            least = np.partition(closeness, last_place, axis=1)[:, [last_place]]
            target, row = np.nonzero(closeness >= least - _MARGIN)
            pairs.append((target, rows[row]))
        target, row = np.concatenate(pairs, axis=1)
        left = targets.take(target)
        right = batch.drop_columns(axes).take(row)
        yield pa.record_batch(
            left.columns + right.columns, left.schema.names + right.schema.names
        )
