"""Data-quality jobs over the raw feeds, each (spark, data_dir) -> DataFrame.

All are aggregations that combine on the map side, so a hot key costs no more
than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchwatch.functions.calendar import MONTH_PATTERN, parse_month
from merchwatch.functions.values import (
    MISSING_CODE,
    band_midpoint,
    is_blank,
    is_missing_code_text,
    strip,
    parse_decimal,
)
from merchwatch.operators.deliveries import latest_conflicts, resolve_latest
from merchwatch.sources.readers import read_table
from merchwatch.sources.schemas import BAND_COLUMNS, SHARE_COLUMNS

MONTHLY_FEEDS = ("monthly_sales", "customer_mix")
FEED_KEY = ["merchant_id", "month"]


def _feed_counts(df: DataFrame, table: str) -> DataFrame:
    usable = F.coalesce(
        F.col("merchant_id").isNotNull() & F.col("month").rlike(MONTH_PATTERN), F.lit(False)
    )
    per_key = resolve_latest(df.filter(usable), FEED_KEY).select(
        F.col("rows").alias("usable_rows"),
        F.col("consistent").cast("long").alias("kept"),
        F.when(~F.col("consistent"), F.col("rows")).otherwise(0).alias("conflict_rows"),
        F.lit(0).cast("long").alias("bad_key_rows"),
    )
    return _summary(per_key, df.filter(~usable), table)


def _keyed_counts(df: DataFrame, table: str, key: list, usable) -> DataFrame:
    usable = F.coalesce(usable, F.lit(False))
    per_key = df.filter(usable).groupBy(*key).agg(F.count(F.lit(1)).alias("usable_rows")).select(
        "usable_rows",
        F.lit(1).cast("long").alias("kept"),
        F.lit(0).cast("long").alias("conflict_rows"),
        F.lit(0).cast("long").alias("bad_key_rows"),
    )
    return _summary(per_key, df.filter(~usable), table)


def _summary(per_key: DataFrame, bad_rows: DataFrame, table: str) -> DataFrame:
    """Sum per-key counts and unusable rows (one row each) in one aggregation."""
    bad = bad_rows.select(
        F.lit(0).cast("long").alias("usable_rows"), F.lit(0).cast("long").alias("kept"),
        F.lit(0).cast("long").alias("conflict_rows"), F.lit(1).cast("long").alias("bad_key_rows"),
    )
    t = per_key.unionByName(bad).agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("usable_rows", "kept", "conflict_rows", "bad_key_rows")
    ])
    read = F.col("usable_rows") + F.col("bad_key_rows")
    quarantined = F.col("bad_key_rows") + F.col("conflict_rows")
    duplicate = F.col("usable_rows") - F.col("conflict_rows") - F.col("kept")
    return t.select(
        F.lit(table).alias("table_name"),
        read.cast("bigint").alias("rows_read"),
        F.col("kept").cast("bigint").alias("rows_kept"),
        duplicate.cast("bigint").alias("rows_duplicate"),
        quarantined.cast("bigint").alias("rows_quarantined"),
    )


def load_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table: rows read, kept, dropped as duplicates and quarantined.

    A row is quarantined when its key is unusable (null part, invalid yyyyMM
    month or quarter) or, in the monthly feeds, when the key's latest deliveries
    disagree.  Duplicates are identical repeats and superseded deliveries.
    """
    parts = [
        _keyed_counts(read_table(spark, data_dir, "merchants"), "merchants", ["merchant_id"],
                      F.col("merchant_id").isNotNull()),
    ]
    for feed in MONTHLY_FEEDS:
        parts.append(_feed_counts(read_table(spark, data_dir, feed), feed))
    for name in ("district_rent", "district_flow"):
        t = read_table(spark, data_dir, name).withColumn("district", strip("district"))
        usable = F.col("quarter").rlike(MONTH_PATTERN) & F.col("district").isNotNull()
        parts.append(_keyed_counts(t, name, ["quarter", "district"], usable))
    return reduce(DataFrame.unionByName, parts)


def _profile(df: DataFrame, feed: str, text_cols: dict, numeric_cols: tuple) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c, parse in text_cols.items():
        blank = is_blank(c)
        code = is_missing_code_text(c)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(blank).alias(f"{c}__blanks"),
            F.count_if(code).alias(f"{c}__sentinels"),
            F.count_if(F.col(c).isNotNull() & ~blank & ~code & parse(F.col(c)).isNull()).alias(f"{c}__bad"),
        ]
    for c in numeric_cols:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.lit(0).cast("bigint").alias(f"{c}__blanks"),
            F.count_if(F.col(c) == F.lit(MISSING_CODE)).alias(f"{c}__sentinels"),
            F.lit(0).cast("bigint").alias(f"{c}__bad"),
        ]
    wide = df.agg(*aggs)
    cols = list(text_cols) + list(numeric_cols)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"{c}__{m}").cast("bigint").alias(m) for m in ("nulls", "blanks", "sentinels", "bad")],
        )
        for c in cols
    ]
    return wide.select(F.col("rows"), F.explode(F.array(*rows)).alias("__r")).select(
        F.lit(feed).alias("feed"), "__r.column_name", "rows",
        "__r.nulls", "__r.blanks", "__r.sentinels", "__r.bad",
    )


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column of the two monthly feeds: nulls, blanks, missing-value
    codes and unreadable values, in one pass per feed."""
    sales = _profile(
        read_table(spark, data_dir, "monthly_sales"), "monthly_sales",
        {c: band_midpoint for c in BAND_COLUMNS}, ("delivery_share", "industry_rank", "zone_rank"),
    )
    mix = _profile(
        read_table(spark, data_dir, "customer_mix"), "customer_mix",
        {c: parse_decimal for c in SHARE_COLUMNS},
        ("repeat_rate", "new_rate", "origin_resident", "origin_worker", "origin_visitor"),
    )
    return sales.unionByName(mix)


def late_delivery_profile(spark: SparkSession, data_dir: str, late_days: int = 60) -> DataFrame:
    """Per sales month: stored rows, rows delivered ``late_days`` after the month
    closed, merchants, and merchants whose month was restated."""
    sales = read_table(spark, data_dir, "monthly_sales")
    due = F.date_add(F.add_months(parse_month("month"), 1), late_days).cast("timestamp")
    per_row = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_row.groupBy("month", "merchant_id").agg(
        F.sum("__n").alias("__rows"),
        F.sum(F.when(F.col("received_at") >= due, F.col("__n")).otherwise(0)).alias("__late"),
        F.count(F.lit(1)).alias("__distinct"),
    )
    return per_key.groupBy("month").agg(
        F.sum("__rows").cast("bigint").alias("rows"),
        F.sum("__late").cast("bigint").alias("late_rows"),
        F.count("merchant_id").alias("keys"),
        F.count_if(F.col("__distinct") >= 2).alias("restated_keys"),
    )


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly-feed keys held back because their latest deliveries disagree."""
    parts = []
    for feed in MONTHLY_FEEDS:
        t = read_table(spark, data_dir, feed)
        usable = F.col("merchant_id").isNotNull() & F.col("month").rlike(MONTH_PATTERN)
        c = latest_conflicts(t.filter(usable), FEED_KEY)
        parts.append(c.select(
            F.lit(feed).alias("feed"), "merchant_id", "month",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("distinct_latest").cast("bigint").alias("distinct_latest"), "latest_at",
        ))
    return reduce(DataFrame.unionByName, parts)


def decode_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw band text of the sales feed with its midpoint and cell count."""
    sales = read_table(spark, data_dir, "monthly_sales").select(*BAND_COLUMNS)
    cells = sales.select(F.explode(F.array(*[F.col(c) for c in BAND_COLUMNS])).alias("band"))
    counts = cells.groupBy("band").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select("band", band_midpoint("band").alias("midpoint"), "occurrences")
