"""Scorecard jobs and the reports built on card A, each (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchwatch.functions.levels import LEVELS, level_colour, level_icon, level_name
from merchwatch.functions.mix import NO_DATA, dominant_age_band
from merchwatch.operators import commentary, reports
from merchwatch.operators.windows import FULL, last_row, mix_columns, sales_window_features
from merchwatch.plans.features import label_scored, rule_scored
from merchwatch.plans.outputs import deliver, stored_by_month
from merchwatch.plans.panel_queries import mix_panel
from merchwatch.session import work_folder
from merchwatch.sources.readers import read_inputs, read_table

KEY = ["merchant_id", "month"]

RULE_REPORT_COLUMNS = (
    "merchant_id", "name", "zone", "city", "level", "level_name", "score",
    "sales", "transactions", "customers",
    "sales_trend_3", "transactions_trend_3", "customers_trend_3", "tenure",
)


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scored(read_inputs(spark, data_dir))


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_snapshot(scored(spark, data_dir))


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card A score, level and level name of every merchant-month."""
    return scored(spark, data_dir).select(*KEY, "score", "level", "level_name")


def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card B score and level of every merchant-month."""
    return label_scored(read_inputs(spark, data_dir)).select(*KEY, "score", "level")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card A rows of the latest month of the whole panel."""
    return latest(spark, data_dir).select(*KEY, "score", "level")


def warning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the latest month's card A warning report."""
    return latest(spark, data_dir).select(*RULE_REPORT_COLUMNS)


def rule_warning_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Deliver the latest month's card A warnings and return their rows.

    ``folder`` (a new one under the session's work folder by default) receives
    the scored panel by month, the report as CSV (highest score first) and the
    month's summary figures, which are also printed.
    """
    folder = folder or work_folder(spark, "rule-warnings")
    snap = reports.latest_snapshot(stored_by_month(scored(spark, data_dir), f"{folder}/panel"))
    summary = reports.score_stats(snap)
    rows = deliver(snap.select(*RULE_REPORT_COLUMNS), [F.col("score").desc(), F.col("merchant_id").asc()],
                   folder, summary=summary)
    spark.read.schema(summary.schema).parquet(f"{folder}/summary").show()
    return rows


def top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest card A scores of the latest month."""
    return reports.top_risk(latest(spark, data_dir), 20)


def industry_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen industries with the highest latest mean score."""
    return reports.industry_risk(latest(spark, data_dir), 15)


def top_risk_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full monthly history of the three riskiest merchants this month."""
    s = scored(spark, data_dir)
    top3 = reports.top_risk(reports.latest_snapshot(s), 3)
    return reports.histories_of(s, top3).select(*KEY, "sales", "sales_trend_3", "score", "level")


def merchant_history(scored_panel: DataFrame, merchant_id: str) -> DataFrame:
    """One merchant's monthly metrics, trends and card A results, months ascending."""
    return (
        scored_panel.filter(F.col("merchant_id") == F.lit(merchant_id))
        .select("month", "sales", "transactions", "customers",
                "sales_trend_3", "transactions_trend_3", "customers_trend_3", "score", "level")
        .orderBy("month")
    )


def top_merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill-down history of this month's highest-risk merchant."""
    s = scored(spark, data_dir)
    top1 = reports.top_risk(reports.latest_snapshot(s), 1)
    return (
        reports.histories_of(s, top1)
        .select("month", "sales", "transactions", "customers",
                "sales_trend_3", "transactions_trend_3", "customers_trend_3", "score", "level")
        .orderBy("month")
    )


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each level, latest month and all months."""
    return reports.level_distribution(scored(spark, data_dir))


def score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median, min and max score of the latest month."""
    return reports.score_stats(latest(spark, data_dir))


def monthly_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants per level in every month."""
    return reports.monthly_level_counts(scored(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of the bands and the score, with active merchants."""
    return reports.monthly_kpis(scored(spark, data_dir))


def quarterly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per calendar quarter with a low/medium/high band."""
    return reports.quarterly_risk(scored(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scores in thirty equal-width bins."""
    return reports.score_histogram(latest(spark, data_dir), 30)


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-to-level moves between consecutive observed months."""
    return reports.level_transitions(scored(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly median, 90th and 99th percentile score."""
    return reports.approx_score_quantiles(scored(spark, data_dir))


def status_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant's own most recent status with its recent gender mix."""
    s = scored(spark, data_dir).withColumns(mix_columns())
    recent = reports.recent_gender_mix(s)
    last = last_row(s).join(recent, "merchant_id", "left")
    return last.select(
        "merchant_id", "month", "name", "industry", "zone", "city", "level", "score",
        "sales_trend_3", "transactions_trend_3", "customers_trend_3",
        F.col("sales_streak_5").alias("sales_streak"), "tenure", "male_avg_3", "female_avg_3",
    )


def risk_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest merchants and mean score per dominant customer generation."""
    return reports.risk_by_generation(latest(spark, data_dir), mix_panel(spark, data_dir))


def gender_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean male and female customer share across latest merchants."""
    snap = latest(spark, data_dir).select(*KEY)
    mix = mix_panel(spark, data_dir).select(*KEY, "male_total", "female_total")
    return reports.gender_mix(snap.join(mix, KEY, "left"))


def gender_age_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest mean share per gender and age band (ten cells)."""
    return reports.gender_age_matrix(latest(spark, data_dir))


def risk_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest mean score by each gender's dominant age band."""
    snap = latest(spark, data_dir).withColumns({
        "male_band": dominant_age_band("male"), "female_band": dominant_age_band("female"),
    })
    return reports.risk_by_age_band(snap)


def level_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed wording per level, limited to the four levels (a bounded table)."""
    return read_table(spark, data_dir, "level_texts").filter(F.col("level").isin(*[r[0] for r in LEVELS]))


def level_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, colour and icon of each level with its diagnosis and advice."""
    texts = read_table(spark, data_dir, "level_texts")
    return texts.select(
        "level", level_name("level").alias("name"), level_colour("level").alias("colour"),
        level_icon("level").alias("icon"), "diagnosis", "advice",
    )


def recommended_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed diagnosis and advice for each merchant's latest level."""
    snap = latest(spark, data_dir).select("merchant_id", "level")
    return snap.join(F.broadcast(level_texts(spark, data_dir)), "level", "left").select(
        "merchant_id", "level", "diagnosis", "advice"
    )


def one_decimal(c) -> F.Column:
    """Half-even rounding to one decimal, written with exactly one decimal."""
    r = F.bround(c, 1) + F.lit(0.0)
    return F.when(r.isNull(), F.lit("n/a")).otherwise(F.format_number(r, 1))


def situation_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-line decline or stable message per latest merchant."""
    snap = latest(spark, data_dir).select("merchant_id", "month", "level")
    period = mix_panel(spark, data_dir)
    period = sales_window_features(period, FULL).select(*KEY, "dominant_generation", "sales_pct_3")
    rows = snap.join(period, KEY, "left")
    g = F.coalesce("dominant_generation", F.lit(NO_DATA))
    x = F.regexp_replace(one_decimal(F.col("sales_pct_3")), ",", "")
    msg = F.when(
        F.col("level") >= 2,
        F.concat(F.lit("Declining: sales "), x, F.lit("% over 3 months; main customers "), g, F.lit(".")),
    ).otherwise(F.concat(F.lit("Stable: main customers "), g, F.lit(".")))
    return rows.select("merchant_id", "level", msg.alias("situation"))


def mix_vs_sales_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded sample of up to ``n`` rows relating young-share change to sales change.

    Rows are ranked by a seeded hash of their key and the ``n`` smallest kept:
    a distributed top-k that is the same on every run and partitioning.
    """
    feats = sales_window_features(mix_panel(spark, data_dir), FULL)
    eligible = feats.filter(F.col("young_diff_3").isNotNull() & F.col("sales_pct_3").isNotNull())
    h = F.xxhash64(F.lit(seed), "merchant_id", "month")
    return (
        eligible.select(*KEY, "young_diff_3", "sales_pct_3", h.alias("__h"))
        .orderBy("__h", "merchant_id", "month")
        .limit(n)
        .drop("__h")
    )



def attach_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest report rows with returned risk commentary for the top twenty
    merchants (fixed diagnosis and advice when a response is missing or blank)."""
    snap = latest(spark, data_dir)
    top = reports.top_risk(snap, 20)
    responses = read_table(spark, data_dir, "analysis_responses")
    return commentary.attach_analysis(snap.select("merchant_id", "level"), top, responses,
                                      level_texts(spark, data_dir))
