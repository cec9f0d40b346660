"""Every query that has expected-result SQL beside its code returns the same rows
as that SQL run by DuckDB, on the regular tables and on the odd ones (NULLs,
repeated rows and keys)."""

from __future__ import annotations

import glob
import os

import pytest

import adpulse
from adpulse.plans import jobs, maintenance, reports
from oracle import assert_same

PACKAGE = os.path.dirname(adpulse.__file__)
SQL_FILES = sorted(glob.glob(os.path.join(PACKAGE, "operators", "*.sql"))
                   + glob.glob(os.path.join(PACKAGE, "plans", "*.sql")))


def _query(name: str):
    return next(getattr(module, name) for module in (
        reports, jobs, maintenance) if hasattr(module, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES,
                         ids=[os.path.basename(f)[:-4] for f in SQL_FILES])
def test_matches_expected_sql(spark, data_root, sql_file, folder):
    name = os.path.basename(sql_file)[:-len(".sql")]
    table_dir = os.path.join(data_root, folder)
    if not os.path.isdir(table_dir):
        pytest.skip(f"no {folder} tables")
    with open(sql_file) as handle:
        sql = handle.read()
    assert_same(_query(name)(spark, table_dir), sql, table_dir)


def test_every_sql_file_names_a_query():
    for sql_file in SQL_FILES:
        name = os.path.basename(sql_file)[:-len(".sql")]
        assert callable(_query(name))
