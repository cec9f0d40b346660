"""Each topic record once, remembering offset ranges instead of records.

Landed files may deliver a record again, long after the first time. Keeping the
key of every record makes a stream's state grow for ever; offsets of a partition
are nearly dense, though, so the ones seen so far are a few ranges. The state
here is one list of ranges for every ``OFFSETS`` offsets of a partition: it grows
with the gaps, not with the records, and a busy partition is spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Offsets of one partition that share a state.
OFFSETS = 1 << 20


def is_seen(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
            ) -> np.ndarray:
    """Whether each offset lies in one of the sorted ranges ``[start, end)``."""
    if not len(starts):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(starts, offsets, "right") - 1
    return (at >= 0) & (offsets < ends[np.maximum(at, 0)])


def with_offsets(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The ranges that cover ``offsets`` as well, joined where they touch."""
    starts = np.concatenate([starts, offsets])
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(np.concatenate([ends, offsets + 1])[order])
    if not len(starts):
        return starts, ends
    opens = np.append(True, starts[1:] > ends[:-1])
    return starts[opens], ends[np.append(opens[1:], True)]


def _first_deliveries(key: tuple, batches: Iterator[pd.DataFrame],
                      state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(x, np.int64) for x in
                    (state.get if state.exists else ([], [])))
    for batch in batches:
        batch = batch.drop_duplicates("offset")
        offsets = batch["offset"].to_numpy(np.int64)
        new = ~is_seen(offsets, starts, ends)
        starts, ends = with_offsets(offsets[new], starts, ends)
        yield batch[new].drop(columns="_block")
    state.update((starts.tolist(), ends.tolist()))


def first_deliveries(records: DataFrame) -> DataFrame:
    """A stream of topic records without those delivered before."""
    blocks = records.withColumn("_block", F.floor(F.col("offset")
                                                  / F.lit(OFFSETS)))
    return blocks.groupBy("topic", "partition", "_block"
                          ).applyInPandasWithState(
        _first_deliveries, records.schema,
        "starts array<long>, ends array<long>", "append",
        GroupStateTimeout.NoTimeout)
