"""Every job with reference SQL returns the same rows as that SQL run on DuckDB.

The reference states each result by its literal definition (every
lead-purchase pair, window functions over them); the Spark jobs take the
pair-free route, so agreement checks the rewrite as well as the plumbing.
"""

from __future__ import annotations

import pytest

from adfunnel.plans import queries as Q
from adfunnel.plans.reference_sql import REFERENCE_SQL
from compare import diff_multisets, duckdb_over, rows_of_duckdb, rows_of_spark

# Jobs whose library function lives in this package (the streaming ones need
# staged landing folders and are covered in test_streaming.py).
BATCH_JOBS = sorted(n for n in REFERENCE_SQL if hasattr(Q, n))

CORE_JOBS = [
    "campaign_report",
    "campaign_report_nearest_prior",
    "attribute_purchases",
    "attribute_purchases_nearest_prior",
    "window_days_sweep",
    "box_stats",
]


def _check(spark, tables_dir, name):
    con = duckdb_over(tables_dir)
    df = getattr(Q, name)(spark, tables_dir)
    cols, expected = rows_of_duckdb(con, REFERENCE_SQL[name])
    assert df.columns == cols
    problem = diff_multisets(rows_of_spark(df), expected)
    assert not problem, problem


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


@pytest.mark.parametrize("name", CORE_JOBS)
def test_smallest_scale(spark, sf0001, name):
    _check(spark, sf0001, name)
