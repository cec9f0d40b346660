"""Once a cleaning run has settled bronze, only what landed since is looked up
in the routed tables."""

from __future__ import annotations

from adpulse.operators import cleaning
from adpulse.plans import jobs
from adpulse.sources.warehouse import Warehouse
from records import message, record, records_frame


def _land(spark, folder, offsets):
    records_frame(spark, [record(message(str(i), "Click", "Acme", "1 1", (
        "unknown" if i % 3 == 0 else "Male")), i) for i in offsets]
                  ).write.mode("append").parquet(folder)


def test_only_newer_files_are_looked_up(spark, scratch, monkeypatch):
    wh, topic = Warehouse(spark, f"{scratch}/wh"), f"{scratch}/topic"
    looked_up = []
    flags = cleaning.bronze_with_routed_flags

    def watched(bronze, ids):
        looked_up.append((bronze.count(), ids.count()))
        return flags(bronze, ids)

    monkeypatch.setattr(cleaning, "bronze_with_routed_flags", watched)

    def processed():
        rows = wh.bronze().collect()
        assert len(rows) == len({r.id for r in rows})
        return sum(r.processed for r in rows), len(rows)

    _land(spark, topic, range(30))
    jobs.ingest(wh, topic)
    assert processed() == (0, 30)
    jobs.clean(wh, settle=True)
    assert processed() == (30, 30)
    _land(spark, topic, range(30, 40))
    jobs.ingest(wh, topic)
    assert processed() == (30, 40)
    jobs.clean(wh)  # leaves no settlement
    assert processed() == (40, 40)
    jobs.clean(wh, settle=True)
    assert processed() == (40, 40)
    # Rows looked up, and the routed ids they were looked up in: routed files of
    # the settling run itself still count as new.
    assert looked_up == [(30, 0), (0, 30), (10, 30), (10, 40), (0, 0)]
