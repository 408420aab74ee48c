"""Work that one hot client or one long column must not leave to a single task."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from adfunnel.operators import profiling
from adfunnel.operators.matching import lead_purchase_pairs
from adfunnel.streaming.upsert import merge_by_key

LEAD = "lead_id string, lead_created_at date, client_id string, ad_year_month string, d_utm_source string, d_utm_medium string, d_utm_campaign string, d_utm_content string"


@pytest.fixture()
def shuffled(spark):
    """Without the joins and merged partitions that small test tables would get."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.set(key, value)


def test_a_hot_clients_pairs_lie_in_several_partitions(shuffled):
    spark = shuffled
    rng = random.Random(1)
    clients = ["hot"] * 60 + ["a", "b", None]
    leads = [(f"L{i}", None, c, "2023-01", "s", "m", "c", "x") for i, c in enumerate(clients)]
    leads += leads[:5]
    bought = [(f"P{i}", None, c, rng.randint(1, 9)) for i, c in enumerate(["hot"] * 45 + ["a", "a", "z", None])]
    purchases = spark.createDataFrame(bought, "purchase_id string, purchase_created_at date, client_id string, m_purchase_amount int")
    pairs = lead_purchase_pairs(spark.createDataFrame(leads, LEAD), purchases, rows_per_cell=10)
    found = pairs.select("client_id", "lead_id", "purchase_id", F.spark_partition_id().alias("task")).collect()
    expected = sorted((x[2], x[0], y[0]) for x in leads for y in bought if x[2] is not None and x[2] == y[2])
    assert sorted((r[0], r[1], r[2]) for r in found) == expected
    tasks = [r["task"] for r in found if r["client_id"] == "hot"]
    assert len(set(tasks)) >= 4 and max(map(tasks.count, set(tasks))) < len(tasks) / 2


@pytest.mark.parametrize("size", [1, 2, 3, 4, 9, 100, 10_001, 60_000])
def test_quartiles_equal_sorting_all_values(spark, size):
    rng = random.Random(size)
    values = [float(rng.choice([5, 5, 7, rng.randint(0, 10**6), rng.lognormvariate(5, 2)])) for _ in range(size)]
    table = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    (row,) = profiling.exact_quartiles(profiling.long_values([("t", table, "x")])).collect()
    expected = statistics.quantiles(values, n=4, method="inclusive") if size > 1 else values * 3
    assert list(row)[2:] == pytest.approx(expected, rel=1e-12)


def test_a_merge_shuffles_the_table_and_the_batch_once(shuffled, capsys):
    rows = "lead_id string, client_id string, loaded_at int"
    old = shuffled.createDataFrame([("L1", "a", 1), ("L2", "b", 1)], rows)
    new = shuffled.createDataFrame([("L1", "c", 2), ("L3", "d", 2), ("L3", "e", 3), ("L2", "f", 0)], rows)
    merged = merge_by_key(old, new, "lead_id")
    assert sorted(map(tuple, merged.collect())) == [("L1", "c", 2), ("L2", "b", 1), ("L3", "e", 3)]
    capsys.readouterr()
    merge_by_key(old, new, "lead_id").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
