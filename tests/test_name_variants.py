"""Advertiser spelling groups against a plain-Python grouping of bronze."""

from __future__ import annotations

import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from adpulse.plans import reports


def _normal(name: str) -> str:
    folded = unicodedata.normalize("NFKC", name).casefold()
    return re.sub(r"\s+", " ", folded).strip(" ")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_variants_match_plain_grouping(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    names = pq.read_table(os.path.join(path, "bronze_events.parquet"),
                          columns=["advertiser"]).column(0).to_pylist()
    rows: dict[str, int] = {}
    for name in names:
        if name is not None:
            rows[name] = rows.get(name, 0) + 1
    groups: dict[str, list[str]] = {}
    for name in rows:
        groups.setdefault(_normal(name), []).append(name)
    want = {}
    for normal, variants in groups.items():
        if len(variants) >= 2:
            top = sorted(variants, key=lambda v: (-rows[v], v))[0]
            want[normal] = (sorted(variants), sum(rows[v] for v in variants),
                            top)
    got = {r.normal_name: (r.variants, r.rows, r.top_variant) for r in
           reports.advertiser_name_variants(spark, path).collect()}
    assert got == want
    assert want  # the tables do hold case, space and Unicode variants
