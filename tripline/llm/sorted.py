"""Find rows that share a group, in one pass over sorted rows and with the memory of one batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa


def shared_rows(
    copies: bool = False, always: str | None = None, near: tuple[str, Fraction] | None = None
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over rows sorted by their first two columns, group and item (both long, never null).

    Yields the first row of every item in groups of two or more items, and in any group where the column
    ``always`` is true. Added are ``leader``, the group's first item, and ``copy``: with ``copies``, further rows
    of an item come too, marked true. A group's rows stream by; only its first row waits until another item
    shows up, so a group may hold any share of all rows.

    ``near`` names a size of the items and a ratio. Rows are then sorted by group, size and item, and a group also ends
    where the next size is so much larger that the one before is less than that ratio of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = item = leader = size = None  # of the row before
        waiting = None  # the first row of the group before, while no other item has shown up
        for batch in batches:
            if not len(batch):
                continue
            groups, items = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            new = np.ones(len(batch), bool)
            new[1:] = groups[1:] != groups[:-1]
            new[0] = group is None or groups[0] != group
            if near:
                sizes = batch.column(near[0]).to_numpy().astype(np.int64)
                smaller = np.concatenate([[sizes[0] if size is None else size], sizes[:-1]])
                new |= smaller * near[1].denominator < sizes * near[1].numerator
                size = sizes[-1]
            start = np.maximum.accumulate(np.where(new, np.arange(len(batch)), 0))
            leaders = items[start]
            if not new[0]:
                leaders = np.where(start == 0, leader, leaders)
            before = np.concatenate([[items[0] if new[0] else item], items[:-1]])
            other, copy = ~new & (items != before), ~new & (items == before)
            keep = other | (copy & copies)
            first = start[other]
            keep[first[new[first]]] = True
            if always:
                keep |= ~copy & batch.column(always).to_numpy(zero_copy_only=False)
            carried = bool(other[start == 0].any()) and not new[0]
            if waiting is not None and carried:
                yield waiting
            if waiting is not None and (carried or new.any()):
                waiting = None
            out = pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(leaders), pa.array(copy)], [*batch.schema.names, "leader", "copy"]
            )
            yield out.filter(pa.array(keep))
            final = start[-1]
            if new[final] and not keep[final]:
                waiting = out.slice(int(final), 1)
            group, item, leader = groups[-1], items[-1], leaders[-1]

    return run
