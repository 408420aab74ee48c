"""Running count of matched leads per month and campaign, from streams of ads and leads.

Ads and leads arrive in load order and may be weeks late, ads after their
leads, so no watermark may drop state: every clean lead and every ad key
seen so far is kept (compactly, only the columns the match needs). Each
micro-batch matches its new leads against all ad keys seen, and all leads
seen against its new ad keys, and adds the new (report key, lead id) pairs
to a de-duplicated set; the count per key is read off that set. A lead
matches only ad keys of its own day, so the state is partitioned by month and
a batch reads only the months its own rows fall in. The state
lives in committed batch outputs (see ``batch_log``), so a restart resumes
from the last committed batch without counting anything twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.expressions import year_month
from adfunnel.operators.cleaning import clean_leads
from adfunnel.operators.matching import ad_keys, matched_leads
from adfunnel.schemas import AD_KEY, DEFAULT_SOURCES, LEAD_MATCH_KEY, REPORT_KEY
from adfunnel.streaming.batch_log import BatchLog

AD_KEYS_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.DateType()),
        T.StructField("d_utm_source", T.StringType()),
        T.StructField("d_utm_medium", T.StringType()),
        T.StructField("d_utm_campaign", T.StringType()),
        T.StructField("d_utm_content", T.StringType()),
    ]
)
LEAD_STATE_SCHEMA = T.StructType(
    [
        T.StructField("lead_created_at", T.DateType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("d_lead_utm_source", T.StringType()),
        T.StructField("d_lead_utm_medium", T.StringType()),
        T.StructField("d_lead_utm_campaign", T.StringType()),
        T.StructField("d_lead_utm_content", T.StringType()),
        T.StructField("client_id", T.StringType()),
    ]
)
PAIR_SCHEMA = T.StructType(
    [
        T.StructField("ad_year_month", T.StringType()),
        T.StructField("d_utm_source", T.StringType()),
        T.StructField("d_utm_medium", T.StringType()),
        T.StructField("d_utm_campaign", T.StringType()),
        T.StructField("lead_id", T.StringType()),
    ]
)


# Month partition column of the ad key and lead states (the pairs use their ad month).
PART = "state_month"
KEYS_PART_SCHEMA = T.StructType([*AD_KEYS_SCHEMA.fields, T.StructField(PART, T.StringType())])
LEADS_PART_SCHEMA = T.StructType([*LEAD_STATE_SCHEMA.fields, T.StructField(PART, T.StringType())])


def tag_streams(ads: DataFrame, leads: DataFrame) -> DataFrame:
    """One stream of both inputs, told apart by ``kind``."""
    return ads.withColumn("kind", F.lit("ads")).unionByName(
        leads.withColumn("kind", F.lit("leads")), allowMissingColumns=True
    )


def _step(
    log: BatchLog, batch: DataFrame, batch_id: int, sources: Sequence[str], compact_every: int = 0
) -> None:
    if log.is_committed(batch_id):
        return
    batch = batch.persist()
    ads = batch.filter(F.col("kind") == "ads")
    # A lead with no day can never match an ad, so it is not kept as state.
    new_leads = (
        clean_leads(batch.filter(F.col("kind") == "leads"), sources)
        .filter(F.col("lead_created_at").isNotNull())
        .select(*LEAD_STATE_SCHEMA.fieldNames())
        .distinct()
    )
    # The months this batch's rows fall in: a small set bounded by the data's span.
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
    seen_pairs = log.appended_parts("pairs", PAIR_SCHEMA, "ad_year_month", months)

    new_keys = ad_keys(ads).join(seen_keys, AD_KEY, "left_anti")
    all_keys = seen_keys.unionByName(new_keys)
    pairs = matched_leads(all_keys, new_leads).unionByName(matched_leads(new_keys, seen_leads))
    new_pairs = (
        pairs.select(*PAIR_SCHEMA.fieldNames())
        .distinct()
        .join(seen_pairs, PAIR_SCHEMA.fieldNames(), "left_anti")
    )
    outputs = {}
    for table, df, part_col in (
        ("ad_keys", new_keys.withColumn(PART, year_month("created_at")), PART),
        ("leads", new_leads.withColumn(PART, year_month("lead_created_at")), PART),
        ("pairs", new_pairs, "ad_year_month"),
    ):
        path = log.new_path(table, batch_id)
        df.write.partitionBy(part_col).parquet(path)
        outputs[table] = path
    log.commit(batch_id, outputs)
    batch.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        log.compact("ad_keys", KEYS_PART_SCHEMA, batch_id, PART)
        log.compact("leads", LEADS_PART_SCHEMA, batch_id, PART)
        log.compact("pairs", PAIR_SCHEMA, batch_id, "ad_year_month")


def start(
    spark: SparkSession,
    ads_stream: DataFrame,
    leads_stream: DataFrame,
    state_root: str,
    checkpoint: str,
    sources: Sequence[str] = DEFAULT_SOURCES,
    trigger_available_now: bool = True,
    compact_every: int = 50,
):
    """Start the streaming count; returns the query (call ``awaitTermination`` or ``stop``).
    Every ``compact_every`` batches the state is compacted (0 turns compaction off)."""
    log = BatchLog(spark, state_root)
    stream = tag_streams(
        ads_stream.select(*AD_KEY),
        leads_stream.select(*LEAD_MATCH_KEY, "lead_id", "client_id"),
    )
    w = stream.writeStream.foreachBatch(
        lambda df, bid: _step(log, df, bid, sources, compact_every)
    ).option("checkpointLocation", checkpoint)
    if trigger_available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def leads_by_campaign(spark: SparkSession, state_root: str) -> DataFrame:
    """Current distinct matched leads per report key."""
    pairs = BatchLog(spark, state_root).appended_partitioned("pairs", PAIR_SCHEMA)
    return pairs.groupBy(*REPORT_KEY).agg(F.count_distinct("lead_id").alias("n_leads"))
