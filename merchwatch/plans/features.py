"""Feature panels shared by the jobs.

* ``rule_scored``: the full panel (no period limit) with rolling features,
  streaks and card A score, level and name.
* ``label_scored``: the same with card B.
* ``forecast_panel``: the panel limited to 2023-01..2024-12 before any feature,
  with rolling, streak, customer-mix, context, age and calendar features and
  forward labels.
* ``hybrid_panel``: the full panel with the hybrid feature set and card B labels.

Each returns one lazy plan; all windows share a single partitioning by merchant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwatch.functions.calendar import days_since, year_quarter
from merchwatch.operators.panel import FORECAST_PERIOD, Period, build_panel
from merchwatch.operators.scoring import CARD_A, CARD_B, apply_scorecard, forward_labels
from merchwatch.operators.windows import (
    FULL,
    context_features,
    customer_mix_features,
    sales_window_features,
)
from merchwatch.sources.readers import Inputs


def panel_of(inputs: Inputs, context: bool = True, period: Period | None = None,
             delivered_repeat_rate: bool = True) -> DataFrame:
    return build_panel(
        inputs.monthly_sales,
        inputs.customer_mix,
        inputs.merchants,
        inputs.district_rent if context else None,
        inputs.district_flow if context else None,
        period=period,
        keep_delivered_repeat_rate=delivered_repeat_rate,
    )


def with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "month_of_year": F.month("month"),
        "quarter": F.quarter("month"),
        "year": F.year("month"),
        "year_quarter": year_quarter("month"),
    })


def with_days_since_open(df: DataFrame) -> DataFrame:
    return df.withColumn("days_since_open", days_since("month", "opened_on"))


def rule_scored(inputs: Inputs, context: bool = False) -> DataFrame:
    """Whole panel with rolling features and card A ``score``, ``level``, ``level_name``."""
    feats = sales_window_features(panel_of(inputs, context=context), FULL)
    return apply_scorecard(feats, CARD_A, with_name=True)


def label_scored(inputs: Inputs, context: bool = False) -> DataFrame:
    """Whole panel with rolling features and card B ``score`` and ``level``."""
    feats = sales_window_features(panel_of(inputs, context=context), FULL)
    return apply_scorecard(feats, CARD_B)


def forecast_panel(inputs: Inputs, period: Period = FORECAST_PERIOD) -> DataFrame:
    """Period-limited panel with every forecast feature, forward labels and the
    card A score of each row."""
    panel = panel_of(inputs, context=True, period=period)
    feats = sales_window_features(panel, FULL)
    feats = customer_mix_features(feats)
    feats = context_features(feats)
    feats = with_days_since_open(with_calendar(feats))
    feats = forward_labels(feats)
    return apply_scorecard(feats, CARD_A, score="rule_score", level="rule_level")


def candidate_panel(inputs: Inputs, period: Period = FORECAST_PERIOD) -> DataFrame:
    """The period's rows with every candidate feature.  Sales windows look back
    over the whole history, customer-mix and context changes over the period."""
    feats = sales_window_features(panel_of(inputs), FULL)
    feats = feats.filter(F.date_format("month", "yyyyMM").between(period.start, period.end))
    return with_days_since_open(with_calendar(context_features(customer_mix_features(feats))))


def hybrid_panel(inputs: Inputs) -> DataFrame:
    """Whole panel with the hybrid feature set and card B ``score``/``level`` labels."""
    panel = panel_of(inputs, context=True)
    feats = sales_window_features(panel, FULL)
    feats = customer_mix_features(feats)
    feats = context_features(feats)
    feats = with_calendar(feats)
    return apply_scorecard(feats, CARD_B)
