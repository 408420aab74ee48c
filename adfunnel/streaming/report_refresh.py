"""Keeping the campaign report current as ads, leads and purchases arrive in load batches.

Each micro-batch (of one tagged stream of the three inputs) updates compact
state instead of recomputing from raw history:

* ``spend``: the batch's clicks and cost per report key (sums are additive);
* ``ad_keys`` and ``leads``: ad keys and clean, dated leads seen so far;
* ``matched``: the matched lead rows, grown by the batch's new leads against
  the ad keys and by the batch's new ad keys against the leads; a lead sent
  again is stored again, which neither counts nor attribution notice;
* ``purchases``: attributable purchase rows seen so far;
* ``attribution``: the current attributed sale of every client. A client's
  attribution depends only on its own matched leads and purchases, so only
  clients with new matched leads or new purchases, and clients sharing a
  purchase id with them, are re-attributed from their full history; a new
  lead can void an older sale of its client.

A lead matches only ad keys of its own day, so ad keys, leads and matched
rows are stored partitioned by month, and a batch reads only the months its
own rows fall in: a batch of late rows for last month does not scan the
history. Re-attribution still reads the full history of the touched clients.

The report is then assembled from the states (spend, distinct leads per key,
sales per key), compared with the previous report, and the changed rows,
new keys and vanished keys (cost now 0) are recorded as a change set next to
the new report snapshot, all committed under the batch id. Restarting
resumes from the last committed batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.operators import attribution as attr
from adfunnel.operators import report as rpt
from adfunnel.functions.expressions import year_month
from adfunnel.operators.cleaning import clean_leads
from adfunnel.operators.matching import MATCHED_LEAD_COLUMNS, ad_keys, matched_leads
from adfunnel.schemas import (
    AD_KEY,
    ATTRIBUTION_COLUMNS,
    DEFAULT_SOURCES,
    DEFAULT_WINDOW_DAYS,
    REPORT_COLUMNS,
    REPORT_KEY,
)
from adfunnel.streaming.batch_log import BatchLog
from adfunnel.streaming.leads_stream import AD_KEYS_SCHEMA, LEAD_STATE_SCHEMA

_S = T.StringType()
SPEND_SCHEMA = T.StructType(
    [T.StructField(c, _S) for c in REPORT_KEY]
    + [T.StructField("clicks", T.LongType()), T.StructField("ad_cost", T.DecimalType(28, 2))]
)
MATCHED_SCHEMA = T.StructType(
    [
        T.StructField("client_id", _S),
        T.StructField("lead_id", _S),
        T.StructField("lead_created_at", T.DateType()),
        *[T.StructField(c, _S) for c in MATCHED_LEAD_COLUMNS[3:]],
    ]
)
PURCHASE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("purchase_created_at", T.DateType()),
        T.StructField("purchase_id", _S),
        T.StructField("client_id", _S),
        T.StructField("m_purchase_amount", T.DecimalType(18, 2)),
    ]
)
ATTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", _S),
        T.StructField("client_id", _S),
        T.StructField("lead_id", _S),
        T.StructField("purchase_created_at", T.DateType()),
        T.StructField("lead_created_at", T.DateType()),
        T.StructField("m_purchase_amount", T.DecimalType(18, 2)),
        *[T.StructField(c, _S) for c in ATTRIBUTION_COLUMNS[6:11]],
        T.StructField("day_gap", T.IntegerType()),
    ]
)
REPORT_SCHEMA = T.StructType(
    [T.StructField(c, _S) for c in REPORT_KEY]
    + [
        T.StructField("clicks", T.LongType()),
        T.StructField("ad_cost", T.DecimalType(28, 2)),
        T.StructField("n_leads", T.LongType()),
        T.StructField("n_sales", T.LongType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("cpl", T.DoubleType()),
        T.StructField("roas", T.DoubleType()),
    ]
)
CHANGE_SCHEMA = T.StructType([T.StructField("change", _S), *REPORT_SCHEMA.fields])

# Month partition column of the ad key, lead and matched states.
PART = "state_month"
KEYS_PART_SCHEMA = T.StructType([*AD_KEYS_SCHEMA.fields, T.StructField(PART, _S)])
LEADS_PART_SCHEMA = T.StructType([*LEAD_STATE_SCHEMA.fields, T.StructField(PART, _S)])
MATCHED_PART_SCHEMA = T.StructType([*MATCHED_SCHEMA.fields, T.StructField(PART, _S)])


def tag_streams(ads: DataFrame, leads: DataFrame, purchases: DataFrame) -> DataFrame:
    """One stream of the three inputs, told apart by ``kind``."""
    return (
        ads.withColumn("kind", F.lit("ads"))
        .unionByName(leads.withColumn("kind", F.lit("leads")), allowMissingColumns=True)
        .unionByName(purchases.withColumn("kind", F.lit("purchases")), allowMissingColumns=True)
    )


def report_from_state(spend: DataFrame, matched: DataFrame, attributed: DataFrame) -> DataFrame:
    """The campaign report assembled from the compact states."""
    s = spend.groupBy(*REPORT_KEY).agg(
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("ad_cost").cast("decimal(28,2)").alias("ad_cost"),
    )
    f = rpt.funnel(s, rpt.leads_by_key(matched), rpt.sales_by_key(attributed), REPORT_KEY)
    f = f.filter(~F.col("ad_cost").eqNullSafe(F.lit(0)))
    return rpt.with_ratios(f).select(*REPORT_COLUMNS)


def _shared_purchase_ids(purchases: DataFrame) -> DataFrame:
    """``(purchase_id, client_id)`` of the purchase ids that several clients hold; most have one."""
    holders = purchases.groupBy("purchase_id").agg(F.min("client_id").alias("first"), F.max("client_id").alias("last"))
    shared = holders.filter(F.col("first") < F.col("last"))
    return purchases.join(shared, "purchase_id", "left_semi").select("purchase_id", "client_id").distinct()


def _with_sharers(shared: DataFrame, clients: DataFrame) -> DataFrame:
    """``clients`` and every client holding a purchase id that one of them holds."""
    ids = shared.join(clients, "client_id", "left_semi").select("purchase_id").distinct()
    holders = shared.join(ids, "purchase_id", "left_semi").select("client_id")
    return clients.unionByName(holders).distinct()


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows to upsert (new or changed) and keys to delete, as a change set."""
    cols = REPORT_SCHEMA.fieldNames()
    upserts = new.join(old, cols, "left_anti").withColumn("change", F.lit("upsert"))
    deletes = old.join(new.select(*REPORT_KEY), REPORT_KEY, "left_anti").withColumn(
        "change", F.lit("delete")
    )
    return upserts.unionByName(deletes).select("change", *cols)


def _step(
    log: BatchLog,
    batch: DataFrame,
    batch_id: int,
    sources: Sequence[str],
    window_days: int,
    mode: str,
    compact_every: int = 0,
) -> None:
    if log.is_committed(batch_id):
        return
    batch = batch.persist()
    ads = batch.filter(F.col("kind") == "ads")
    spend = rpt.spend_by_key(ads, REPORT_KEY)
    new_leads = (
        clean_leads(batch.filter(F.col("kind") == "leads"), sources)
        .filter(F.col("lead_created_at").isNotNull())
        .select(*LEAD_STATE_SCHEMA.fieldNames())
        .distinct()
    )
    # The months this batch's ads and leads fall in: at most the months of
    # the data's span, however many rows the batch carries.
    months = [
        r[0]
        for r in ads.select(year_month("created_at").alias("m"))
        .unionByName(new_leads.select(year_month("lead_created_at").alias("m")))
        .distinct()
        .collect()
        if r[0] is not None
    ]
    seen_keys = log.appended_parts("ad_keys", KEYS_PART_SCHEMA, PART, months).drop(PART)
    seen_leads = log.appended_parts("leads", LEADS_PART_SCHEMA, PART, months).drop(PART)

    new_keys = ad_keys(ads).join(seen_keys, AD_KEY, "left_anti")
    new_matched = matched_leads(seen_keys.unionByName(new_keys), new_leads).unionByName(
        matched_leads(new_keys, seen_leads)
    )
    new_purchases = (
        batch.filter(F.col("kind") == "purchases")
        .select(*PURCHASE_STATE_SCHEMA.fieldNames())
        .filter(F.col("client_id").isNotNull() & F.col("purchase_id").isNotNull())
    )

    outputs = {}
    for table, df, month_of in (
        ("spend", spend, None),
        ("ad_keys", new_keys, "created_at"),
        ("leads", new_leads, "lead_created_at"),
        ("matched", new_matched, "lead_created_at"),
        ("purchases", new_purchases, None),
    ):
        path = log.new_path(table, batch_id)
        if month_of is None:
            df.write.parquet(path)
        else:
            # a few files a month instead of one from every task, which all later batches would open
            by_month = df.withColumn(PART, year_month(month_of)).hint("rebalance", PART)
            by_month.write.partitionBy(PART).parquet(path)
        outputs[table] = path
    spark = batch.sparkSession
    # Explicit schemas: a partitioned write of no rows leaves no file to infer from.
    fresh = {
        table: spark.read.schema(schema).parquet(outputs[table])
        for table, schema in (("matched", MATCHED_SCHEMA), ("purchases", PURCHASE_STATE_SCHEMA))
    }

    matched_all = log.appended_partitioned("matched", MATCHED_PART_SCHEMA, outputs["matched"]).drop(PART)
    purchases_all = log.appended("purchases", PURCHASE_STATE_SCHEMA, outputs["purchases"])

    def stored(table: str, df: DataFrame) -> DataFrame:
        """``df`` from files of this batch, so that no later step works it out again."""
        path = log.new_path(table, batch_id)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    touched = (
        fresh["matched"].select("client_id").unionByName(fresh["purchases"].select("client_id")).distinct()
    )
    # Both rules compare the leads of every client that holds a purchase id, so
    # a client sharing a purchase id with a touched client is re-attributed as
    # well, over the clients sharing ids with it in turn.
    shared = stored("shared_ids", _shared_purchase_ids(purchases_all))
    affected = stored("affected", _with_sharers(shared, touched))
    context = stored("context", _with_sharers(shared, affected))
    re_attributed = attr.attribute_purchases(
        matched_all.join(context, "client_id", "left_semi"),
        purchases_all.join(context, "client_id", "left_semi"),
        window_days,
        mode,
    ).join(affected, "client_id", "left_semi")
    kept = log.latest("attribution", ATTRIBUTION_SCHEMA).join(affected, "client_id", "left_anti")
    attribution = kept.unionByName(re_attributed.select(*ATTRIBUTION_SCHEMA.fieldNames()))
    path = log.new_path("attribution", batch_id)
    attribution.write.parquet(path)
    outputs["attribution"] = path

    new_report = report_from_state(
        log.appended("spend", SPEND_SCHEMA, outputs["spend"]),
        matched_all,
        spark.read.parquet(path),
    )
    path = log.new_path("report", batch_id)
    new_report.write.parquet(path)
    outputs["report"] = path
    changes = report_changes(log.latest("report", REPORT_SCHEMA), spark.read.parquet(path))
    path = log.new_path("changes", batch_id)
    changes.write.parquet(path)
    outputs["changes"] = path
    log.commit(batch_id, outputs)
    batch.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        for table, schema, part in (
            ("spend", SPEND_SCHEMA, None),
            ("ad_keys", KEYS_PART_SCHEMA, PART),
            ("leads", LEADS_PART_SCHEMA, PART),
            ("matched", MATCHED_PART_SCHEMA, PART),
            ("purchases", PURCHASE_STATE_SCHEMA, None),
            ("changes", CHANGE_SCHEMA, None),
        ):
            log.compact(table, schema, batch_id, part)


def start(
    spark: SparkSession,
    ads_stream: DataFrame,
    leads_stream: DataFrame,
    purchases_stream: DataFrame,
    state_root: str,
    checkpoint: str,
    sources: Sequence[str] = DEFAULT_SOURCES,
    window_days: int = DEFAULT_WINDOW_DAYS,
    mode: str = attr.MIN_GAP,
    trigger_available_now: bool = True,
    compact_every: int = 50,
):
    """Start the refresh; returns the streaming query. Every ``compact_every`` batches
    the append-only state is compacted (0 turns compaction off)."""
    log = BatchLog(spark, state_root)
    stream = tag_streams(ads_stream, leads_stream, purchases_stream)
    w = stream.writeStream.foreachBatch(
        lambda df, bid: _step(log, df, bid, sources, window_days, mode, compact_every)
    ).option("checkpointLocation", checkpoint)
    if trigger_available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def current_report(spark: SparkSession, state_root: str) -> DataFrame:
    return BatchLog(spark, state_root).latest("report", REPORT_SCHEMA)


def change_log(spark: SparkSession, state_root: str) -> DataFrame:
    return BatchLog(spark, state_root).appended("changes", CHANGE_SCHEMA)
