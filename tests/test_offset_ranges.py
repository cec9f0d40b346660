"""Ingest that remembers offset ranges: the same bronze as with one key per
record, across restarts, with a state that does not grow with the records."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from adpulse.sources.warehouse import Warehouse
from adpulse.streaming import pipeline
from adpulse.streaming.offsets import is_seen, with_offsets
from adpulse.streaming.sources import topic_file_stream
from records import message, record, records_frame


@given(st.lists(st.lists(st.integers(0, 60), unique=True)))
def test_ranges_hold_exactly_the_offsets(batches):
    starts = ends = np.zeros(0, np.int64)
    seen: set[int] = set()
    for batch in batches:
        offsets = np.array(batch, np.int64)
        assert is_seen(offsets, starts, ends).tolist() \
            == [o in seen for o in batch]
        new = offsets[~is_seen(offsets, starts, ends)]
        starts, ends = with_offsets(new, starts, ends)
        seen |= set(batch)
        assert [o for a, b in zip(starts, ends) for o in range(a, b)] \
            == sorted(seen)
        assert all(starts[1:] > ends[:-1])


def test_restart_lands_every_record_once(spark, scratch):
    wh, topic = Warehouse(spark, f"{scratch}/wh"), f"{scratch}/topic"

    def land(*offsets):
        records_frame(spark, [
            record(message("1", "Click"), o, partition=p, key=None)
            for o in offsets for p in (0, 1)]).write.mode("append").parquet(
            topic)
        query = pipeline.start_ingest(
            wh, topic_file_stream(spark, topic), {"availableNow": True},
            deduplicate="ranges")
        pipeline.run_to_end(query)
        return query.lastProgress.stateOperators[0].numRowsTotal

    rows = [land(*range(0, 100), 5, 5), land(*range(50, 300), 2_000_000),
            land(*range(0, 400), 2_000_000, 2_000_001)]
    # One state for each partition and block of offsets.
    assert rows == [2, 4, 4]
    ids = [r.id for r in wh.ingested_bronze().select("id").collect()]
    assert len(ids) == len(set(ids)) == 2 * 402
