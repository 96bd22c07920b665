"""Every report with reference SQL agrees with DuckDB on the sample tables, odd rows included."""

import os

import duckdb
import pytest

from subpulse.plans import reports
from subpulse.plans.compare import diff_rows
from subpulse.plans.reference_sql import REFERENCE_SQL

TABLES = ("app_events", "subscriptions", "marketing_spend", "currency_rates")
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, folder, t)}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, data_root, duck, folder, name):
    df = getattr(reports, name)(spark, os.path.join(data_root, folder))
    rel = duck[folder].execute(REFERENCE_SQL[name])
    assert [d[0] for d in rel.description] == df.columns
    problem = diff_rows([tuple(r) for r in df.collect()], rel.fetchall())
    assert problem == "", problem
