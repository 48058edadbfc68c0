"""Runs of warnings in a scored panel: episodes, and what came before a closure.

Rows count, not calendar months: a month without figures doesn't break a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchwatch.functions.calendar import parse_day
from merchwatch.operators.windows import by_merchant


def warned() -> Column:
    """Whether a row's level is warning or danger."""
    return F.col("level") >= 2


def month_number(day: Column | str) -> Column:
    """Calendar months since year 0, so that differences count months."""
    return F.year(day) * 12 + F.month(day)


def closure_warnings(scored: DataFrame, merchants: DataFrame) -> DataFrame:
    """For each merchant with a readable closing date: the rows of ``scored`` before the month of closing, the level of
    the last of them, and since when and how many months before the closing it had been warned without a break."""
    closed = (merchants.select("merchant_id", "industry", parse_day("closed_on").alias("closed_on"))
              .filter("merchant_id is not null and closed_on is not null").dropDuplicates(["merchant_id"]))
    before = F.when(F.col("month") < F.trunc("closed_on", "month"), F.col("month"))
    # Both sides are dealt by merchant, so the window and the aggregation need no further shuffle.
    rows = closed.join(scored.select("merchant_id", "month", "level"), "merchant_id", "left").withColumn("month", before)
    rows = rows.withColumn("__calm", F.max(F.when(~warned(), F.col("month"))).over(Window.partitionBy("merchant_id")))
    in_run = warned() & (F.col("__calm").isNull() | (F.col("month") > F.col("__calm")))
    found = rows.groupBy("merchant_id").agg(
        F.first("industry").alias("industry"), F.first("closed_on").alias("closed_on"), F.count("month").alias("observed"),
        F.max("month").alias("last_month"), F.max_by("level", "month").cast("int").alias("last_level"),
        F.min(F.when(in_run, F.col("month"))).alias("warned_since"))
    return found.withColumn("lead_months", (month_number("closed_on") - month_number("warned_since")).cast("int"))


def warning_episodes(scored: DataFrame) -> DataFrame:
    """Each merchant's unbroken runs of warned rows in order: begin, end, length, peak and outcome.

    A run that a later row follows has 'recovered'; one that ends in the panel's last month is 'open'; after any other
    the merchant has no more rows, and it has 'stopped'."""
    w = by_merchant()
    rows = scored.select("merchant_id", "month", "industry", "score", "level").withColumns({
        "__run": F.count_if(~warned()).over(w),  # equal within a run of warnings
        "__last": F.lead("month").over(w).isNull()}).filter(warned())
    runs = rows.groupBy("merchant_id", "__run").agg(
        F.first("industry").alias("industry"), F.min("month").alias("started"), F.max("month").alias("ended"),
        F.count(F.lit(1)).alias("warned_rows"), F.max("score").alias("peak_score"),
        F.min(F.struct((-F.col("score")).alias("s"), "month"))["month"].alias("peak_month"), F.max("__last").alias("__last"))
    latest = F.broadcast(scored.agg(F.max("month").alias("__latest")))  # one row
    outcome = F.when(~F.col("__last"), "recovered").when(F.col("ended") == F.col("__latest"), "open").otherwise("stopped")
    return runs.join(latest).select(
        "merchant_id", F.row_number().over(Window.partitionBy("merchant_id").orderBy("__run")).alias("episode"), "industry",
        "started", "ended", "warned_rows", "peak_score", "peak_month", outcome.alias("outcome"))
