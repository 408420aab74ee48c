"""Table profiles: key audits, null patterns, distributions, box-plot figures and load delays.

Profiles are ordinary aggregates: each returns a small DataFrame and nothing is
collected. Exact quartiles use Spark's ``percentile`` aggregate, whose buffer
holds one counter per *distinct* value, so memory grows with the number of
distinct amounts, not with rows; ``approx_quartiles`` is the fixed-memory
alternative for very large, high-cardinality columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.expressions import year_month


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def count_distinct_ids(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: all records and distinct non-null values of its id column."""
    parts = [
        df.agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(col).alias("n_distinct"),
        ).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "n_rows", "n_distinct"
        )
        for name, (df, col) in tables.items()
    ]
    return _union_all(parts)


def key_uniqueness(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table: all records and distinct key tuples, null equal to null.

    Counting a struct treats nulls inside it as equal values, unlike
    ``count(DISTINCT a, b)``, which skips any tuple with a null.
    """
    parts = [
        df.agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct(*keys)).alias("n_keys"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_keys")
        for name, (df, keys) in tables.items()
    ]
    return _union_all(parts)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type and non-null count of every column; one aggregate pass per table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count("*").alias("__n_rows"),
            *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(cols)],
        )
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"__nn_{i}").alias("n_non_null"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("c")
        parts.append(
            agg.select(F.col("__n_rows").alias("n_rows"), stack).select(
                F.lit(name).alias("table_name"),
                "c.column_name",
                "c.data_type",
                "n_rows",
                "c.n_non_null",
            )
        )
    return _union_all(parts)


def _numeric(df: DataFrame, col: str):
    """A column as a double; dates become days since 1970-01-01."""
    dtype = df.schema[col].dataType.simpleString()
    if dtype == "date":
        return F.unix_date(F.col(col)).cast("double"), True
    return F.col(col).cast("double"), False


def long_values(columns: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """``(table_name, column_name, is_date, value)`` rows for the given columns, nulls left out."""
    parts = []
    for table, df, col in columns:
        value, is_date = _numeric(df, col)
        parts.append(
            df.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit(is_date).alias("is_date"),
                value.alias("value"),
            ).filter(F.col("value").isNotNull())
        )
    return _union_all(parts)


#: ``percentile_approx`` misses a rank by this part of all rows at most.
_RANK_ERROR = 1 / 10_000
_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def exact_quartiles(values: DataFrame) -> DataFrame:
    """``(table_name, column_name, q25, q50, q75)`` of :func:`long_values` rows.

    Quartiles interpolate linearly between order statistics at ``(n-1)p``. A
    sketch first narrows each quartile down to a band of values that must hold
    it. Rows below a band are only counted, where they lie; the few different
    values inside it are ranked. So no task ever holds the values of a column.
    """
    key = ["table_name", "column_name"]
    ends = [p + side * 3 * _RANK_ERROR for p in _QUARTILES.values() for side in (-1, 1)]
    sketch = values.groupBy(*key).agg(
        F.count("value").alias("n"), F.percentile_approx("value", ends, int(1 / _RANK_ERROR)).alias("ends")
    )
    bands = F.array(
        *[
            F.struct(F.lit(name).alias("quartile"), F.lit(p).alias("p"), F.col("ends")[2 * at].alias("low"), F.col("ends")[2 * at + 1].alias("high"))
            for at, (name, p) in enumerate(_QUARTILES.items())
        ]
    )
    # three rows per column
    bands = sketch.select(*key, "n", F.explode(bands).alias("band")).select(*key, "n", "band.*")
    # in a short column the band's ends could be the wanted ranks' neighbours
    short = F.col("n") * _RANK_ERROR < 1
    near = values.join(F.broadcast(bands), key).where(short | (F.col("value") <= F.col("high")))
    group = [*key, "quartile", "p", "n"]
    counted = near.groupBy(*group, F.when(short | (F.col("value") >= F.col("low")), F.col("value")).alias("value")).agg(
        F.count("*").alias("rows")
    )
    rank = F.sum("rows").over(Window.partitionBy(*group).orderBy(F.col("value").asc_nulls_first()))
    place = (F.col("n") - 1) * F.col("p")
    lower, upper = (F.min(F.when(F.col("rank") > side(place), F.col("value"))) for side in (F.floor, F.ceil))
    part = F.any_value(place - F.floor(place))
    found = counted.withColumn("rank", rank).groupBy(*group).agg(
        F.when(lower == upper, lower).otherwise(lower * (1 - part) + upper * part).alias("found")
    )
    return found.groupBy(*key).agg(*[F.max(F.when(F.col("quartile") == q, F.col("found"))).alias(q) for q in _QUARTILES])


def describe_columns(columns: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column.

    The deviation is left out (null) for dates and for fewer than two values.
    """
    v = long_values(columns)
    g = v.groupBy("table_name", "column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.max("is_date").alias("is_date"),
    )
    return g.join(exact_quartiles(v), ["table_name", "column_name"]).select(
        "table_name",
        "column_name",
        "n",
        "mean",
        F.when(~F.col("is_date") & (F.col("n") >= 2), F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def box_fences(values: DataFrame) -> DataFrame:
    """Exact quartiles and the 1.5 x IQR fences per (table_name, column_name)."""
    q = exact_quartiles(values).withColumn("iqr", F.col("q75") - F.col("q25"))
    return q.withColumn("lo_fence", F.col("q25") - 1.5 * F.col("iqr")).withColumn(
        "hi_fence", F.col("q75") + 1.5 * F.col("iqr")
    )


def box_stats(columns: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Quartiles, whiskers and outlier counts per column (outliers are counted, not removed).

    The fences are one row per column, so joining them back is a broadcast
    of a few rows whatever the data size.
    """
    values = long_values(columns)
    fences = box_fences(values)
    keyed = values.join(F.broadcast(fences), ["table_name", "column_name"])
    inside_lo = F.col("value") >= F.col("lo_fence")
    inside_hi = F.col("value") <= F.col("hi_fence")
    g = keyed.groupBy("table_name", "column_name", "q25", "q50", "q75", "iqr").agg(
        F.min(F.when(inside_lo, F.col("value"))).alias("lo_in"),
        F.max(F.when(inside_hi, F.col("value"))).alias("hi_in"),
    )
    g = g.withColumn("lower_whisker", F.least(F.col("lo_in"), F.col("q25"))).withColumn(
        "upper_whisker", F.greatest(F.col("hi_in"), F.col("q75"))
    )
    whiskers = g.select("table_name", "column_name", "lower_whisker", "upper_whisker")
    counts = (
        values.join(F.broadcast(whiskers), ["table_name", "column_name"])
        .groupBy("table_name", "column_name")
        .agg(
            F.count(
                F.when(
                    (F.col("value") < F.col("lower_whisker"))
                    | (F.col("value") > F.col("upper_whisker")),
                    1,
                )
            ).alias("n_outliers")
        )
    )
    return g.join(counts, ["table_name", "column_name"]).select(
        "table_name",
        "column_name",
        "q25",
        "q50",
        "q75",
        "iqr",
        "lower_whisker",
        "upper_whisker",
        "n_outliers",
    )


def outlier_rows(
    df: DataFrame, table_name: str, column: str, whiskers: DataFrame
) -> DataFrame:
    """Rows of ``df`` whose ``column`` lies outside its box-plot whiskers, with side low/high."""
    w = whiskers.filter(
        (F.col("table_name") == table_name) & (F.col("column_name") == column)
    ).select("lower_whisker", "upper_whisker", F.lit(column).alias("__col"))
    v = F.col(column).cast("double")
    keyed = df.withColumn("__col", F.lit(column)).join(F.broadcast(w), "__col")
    side = F.when(v < F.col("lower_whisker"), "low").when(v > F.col("upper_whisker"), "high")
    return (
        keyed.withColumn("side", side)
        .filter(F.col("side").isNotNull())
        .drop("__col", "lower_whisker", "upper_whisker")
    )


def approx_quartiles(
    df: DataFrame, value: str, group: Sequence, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles per group with Greenwald-Khanna sketches.

    Each quartile is a value of the group whose rank is within ``n / accuracy``
    of the exact rank; memory per group is fixed by ``accuracy``.
    """
    g = df.filter(F.col(value).isNotNull()).groupBy(*group).agg(
        F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return g.select(
        *group, F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def null_pattern_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Records per combination of null flags; ``columns`` maps output flag -> column."""
    flags = [F.col(c).isNull().alias(flag) for flag, c in columns.items()]
    return df.groupBy(*flags).agg(F.count("*").alias("n_leads"))


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Records per exact value of a column, null its own group."""
    return df.groupBy(column).agg(F.count("*").alias(name))


def lead_source_mix_by_month(leads: DataFrame) -> DataFrame:
    """Distinct leads per lead month and raw source tag (null a group of its own)."""
    return (
        leads.filter(F.col("lead_created_at").isNotNull())
        .groupBy(year_month("lead_created_at").alias("lead_month"), "d_lead_utm_source")
        .agg(F.count_distinct("lead_id").alias("n_leads"))
    )


def top_clients_by_leads(leads: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the most distinct leads (ties to the lower id), ranked.

    A top-k over the per-client counts: Spark plans it as a per-partition
    top-k and a final merge of ``k`` rows per partition.
    """
    per_client = (
        leads.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count_distinct("lead_id").alias("n_leads"))
    )
    top = per_client.orderBy(F.col("n_leads").desc(), F.col("client_id").asc()).limit(k)
    return rank_rows(top, [F.col("n_leads").desc(), F.col("client_id").asc()]).select(
        "rank", "client_id", "n_leads"
    )


def rank_rows(limited: DataFrame, order) -> DataFrame:
    """Number an already-limited (small) result 1..n in the given order."""
    from pyspark.sql import Window

    # Runs over at most the limit's rows, after the distributed top-k.
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return limited.withColumn("rank", F.row_number().over(w).cast("int"))


def late_arrivals(
    tables: Mapping[str, tuple[DataFrame, str]], late_days: float = 7
) -> DataFrame:
    """Per table and event month: rows, rows loaded more than ``late_days`` late, longest delay.

    A delay is ``loaded_at`` minus 00:00 UTC of the event day, in days; it does
    not depend on the session time zone.
    """
    parts = []
    for name, (df, date_col) in tables.items():
        delay = (
            F.unix_micros("loaded_at") - F.unix_date(date_col).cast("long") * F.lit(86_400_000_000)
        ) / F.lit(86_400_000_000.0)
        parts.append(
            df.filter(F.col(date_col).isNotNull()).select(
                F.lit(name).alias("table_name"),
                year_month(date_col).alias("event_month"),
                delay.alias("delay"),
            )
        )
    return _union_all(parts).groupBy("table_name", "event_month").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(F.col("delay") > late_days, 1)).alias("n_late"),
        F.max("delay").alias("max_delay_days"),
    )
