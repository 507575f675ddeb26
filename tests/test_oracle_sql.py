"""Each query that has SQL beside it gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

import tickwire.plans
from tickwire.plans import (bar_history, bar_reports, consumers, message_reports, price_history, topic_reports,
                            vendor_reports)
from helpers import diff_summary, duckdb_rows, norm_rows

SQL_DIR = Path(tickwire.plans.__file__).parent / "sql"
MODULES = [message_reports, topic_reports, consumers, bar_reports, vendor_reports, bar_history, price_history]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job_for(name):
    for module in MODULES:
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise LookupError(name)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, tables):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    df = job_for(name)(spark, tables_dir)
    columns, expected = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), tables_dir)
    assert df.columns == columns
    mine, theirs = norm_rows(df.collect()), norm_rows(expected)
    assert mine == theirs, diff_summary(mine, theirs)
