"""Panel and feature tables, each a job of (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchwatch.functions.mix import dominant_age_band, dominant_generation
from merchwatch.operators import reports
from merchwatch.operators.panel import FORECAST_PERIOD, PANEL_COLUMNS
from merchwatch.operators.windows import (
    CONTEXT_FEATURES,
    FULL,
    MIX_FEATURES,
    context_features as add_context_features,
    customer_mix_features as add_mix_features,
    mix_columns,
    sales_window_features as add_window_features,
    streak_columns,
    window_feature_columns,
)
from merchwatch.plans.features import panel_of, with_calendar, with_days_since_open
from merchwatch.plans.outputs import stored_by_month
from merchwatch.session import work_folder
from merchwatch.sources.readers import read_inputs

KEY = ["merchant_id", "month"]


def build_panel(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The cleaned merchant-by-month panel with context, stored by month in the
    new folder ``folder`` (by default one under the session's work folder)."""
    panel = panel_of(read_inputs(spark, data_dir), context=True).select(*PANEL_COLUMNS)
    return stored_by_month(panel, folder or work_folder(spark, "panel"))


def sales_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling features of sales, transactions, customers and ticket per row."""
    panel = panel_of(read_inputs(spark, data_dir), context=False)
    feats = add_window_features(panel, FULL)
    return feats.select(*KEY, "tenure", *window_feature_columns(FULL))


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current run of declines (thresholds 0% and -5%) per metric and row."""
    panel = panel_of(read_inputs(spark, data_dir), context=False)
    feats = add_window_features(panel, FULL)
    return feats.select(*KEY, *streak_columns(FULL))


def mix_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2023-2024 panel with customer-mix features."""
    panel = panel_of(read_inputs(spark, data_dir), context=False, period=FORECAST_PERIOD)
    return add_mix_features(panel)


def customer_mix_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender totals, generation shares, dominant generation, entropy and share
    changes per row of the 2023-2024 panel."""
    return mix_panel(spark, data_dir).select(*KEY, *MIX_FEATURES)


def dominant_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest age band of male and of female customers per panel row."""
    panel = panel_of(read_inputs(spark, data_dir), context=False)
    return panel.select(
        *KEY, dominant_age_band("male").alias("male_band"), dominant_age_band("female").alias("female_band")
    )


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales against rent and footfall, resident/worker mix and context changes
    per row of the 2023-2024 panel."""
    panel = panel_of(read_inputs(spark, data_dir), context=True, period=FORECAST_PERIOD)
    return add_context_features(panel).select(*KEY, *CONTEXT_FEATURES)


def days_since_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from opening to each observed month."""
    panel = panel_of(read_inputs(spark, data_dir), context=False)
    return with_days_since_open(panel).select(*KEY, F.col("days_since_open").cast("int"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month of year, quarter, year and year-quarter label per panel row."""
    panel = panel_of(read_inputs(spark, data_dir), context=False)
    return with_calendar(panel).select(*KEY, "month_of_year", "quarter", "year", "year_quarter")


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-rows-ahead sales change, its base label and the escalated label."""
    from merchwatch.operators.scoring import forward_labels as add_labels

    panel = panel_of(read_inputs(spark, data_dir), context=False, period=FORECAST_PERIOD)
    feats = add_labels(add_window_features(panel, FULL))
    return feats.select(*KEY, "forward_change", "base_label", "label")


def recent_gender_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's mean male and female share over its last three rows."""
    panel = panel_of(read_inputs(spark, data_dir), context=False).withColumns(mix_columns())
    return reports.recent_gender_mix(panel)


def peer_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands relative to the industry's mean that month."""
    return reports.peer_relative(panel_of(read_inputs(spark, data_dir), context=False))


def district_context_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of panel rows per month that found rent and footfall figures."""
    panel = panel_of(read_inputs(spark, data_dir), context=True)
    out = panel.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rent_all").alias("rent_rows"),
        F.count("footfall").alias("flow_rows"),
    )
    return out.withColumns({
        "rent_pct": F.col("rent_rows") * 100.0 / F.col("rows"),
        "flow_pct": F.col("flow_rows") * 100.0 / F.col("rows"),
    })


def approx_district_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct merchants per neighbourhood over the whole panel."""
    return reports.approx_district_merchants(panel_of(read_inputs(spark, data_dir), context=False))


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and span of the panel and rows without customer demographics."""
    panel = panel_of(read_inputs(spark, data_dir), context=False).withColumns(mix_columns())
    return reports.panel_profile(panel.withColumn("dominant_generation", dominant_generation()))


def monthly_generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly unweighted mean of young, middle and senior customer shares."""
    return reports.monthly_generation_mix(mix_panel(spark, data_dir))


def monthly_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of each gender-by-age share, in long form (2023-2024)."""
    panel = panel_of(read_inputs(spark, data_dir), context=False, period=FORECAST_PERIOD)
    return reports.monthly_segment_mix(panel)
