"""The merchant-by-month panel every job reads.

Steps (one lazy plan):

1. Optionally limit both monthly feeds to a month range (pushed into the scan).
2. Resolve repeated and restated deliveries per (merchant_id, month) in each feed.
3. Inner-join the two feeds on the key.
4. Decode bands to midpoints, parse share texts, null the missing-value code.
5. Left-join merchant attributes (district trimmed).
6. Left-join quarterly rent and footfall, spread over the quarter's months, on
   (month, district); the context side is broadcast after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwatch.functions.calendar import MONTH_PATTERN, parse_month
from merchwatch.functions.values import band_midpoint, null_missing_code, parse_share, strip
from merchwatch.operators.deliveries import latest_deliveries
from merchwatch.operators.joins import broadcast_if_small
from merchwatch.sources.schemas import BAND_COLUMNS, SHARE_COLUMNS

KEY = ("merchant_id", "month")

METRICS = tuple(c[: -len("_bucket")] for c in BAND_COLUMNS)
SALES_DOUBLES = ("delivery_share", "industry_rank", "zone_rank")
MIX_DOUBLES = ("repeat_rate", "new_rate", "origin_resident", "origin_worker", "origin_visitor")
RENT_MEASURES = ("rent_all", "rent_ground", "rent_other")
FLOW_MEASURES = ("footfall", "residents", "workers")
ATTRIBUTES = ("name", "industry", "zone", "city", "district", "opened_on")

PANEL_COLUMNS = (
    "merchant_id", "month", *ATTRIBUTES, *METRICS, *SALES_DOUBLES, *SHARE_COLUMNS,
    *MIX_DOUBLES, *RENT_MEASURES, *FLOW_MEASURES,
)

# The repeat rate exactly as delivered (missing-value code kept as a number);
# the scorecards read this one, the models read the cleaned ``repeat_rate``.
REPEAT_RATE_DELIVERED = "repeat_rate_delivered"


@dataclass(frozen=True)
class Period:
    """Inclusive month range as ``yyyyMM`` text, e.g. ``Period("202301", "202412")``."""

    start: str
    end: str

    def keep(self, month_text_col: str = "month"):
        return F.col(month_text_col).between(self.start, self.end)


FORECAST_PERIOD = Period("202301", "202412")


def clean_sales(sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Resolved sales rows -> typed metrics (band midpoints, missing code as null), and the columns in ``keep``."""
    return sales.select(
        "merchant_id",
        parse_month("month").alias("month"),
        *[band_midpoint(f"{m}_bucket").alias(m) for m in METRICS],
        *[null_missing_code(c).alias(c) for c in SALES_DOUBLES],
        *keep,
    )


def clean_mix(mix: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Resolved customer-mix rows -> typed shares and rates, and the columns in ``keep``."""
    return mix.select(
        "merchant_id",
        parse_month("month").alias("month"),
        *[parse_share(c).alias(c) for c in SHARE_COLUMNS],
        *[null_missing_code(c).alias(c) for c in MIX_DOUBLES],
        F.col("repeat_rate").alias(REPEAT_RATE_DELIVERED),
        *keep,
    )


def clean_merchants(merchants: DataFrame) -> DataFrame:
    """One row per merchant (delivered copies collapse), district trimmed."""
    return (
        merchants.select(
            "merchant_id", "name", "industry", "zone", "city",
            strip("district").alias("district"), "opened_on",
        )
        .dropDuplicates(["merchant_id"])
    )


def context_by_month(table: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Quarterly neighbourhood figures spread over the quarter's three months.

    Keyed by (month, trimmed district).  Identical repeats count once; should
    two different rows remain for a key, the greatest is kept so the key stays
    unique and the join cannot multiply panel rows.
    """
    quarters = (
        table.filter(F.col("quarter").rlike(MONTH_PATTERN) & F.col("district").isNotNull())
        .select(
            parse_month("quarter").alias("quarter_start"),
            strip("district").alias("district"),
            *[null_missing_code(c).alias(c) for c in measures],
        )
        .groupBy("quarter_start", "district")
        .agg(F.max(F.struct(*measures)).alias("__m"))
    )
    return quarters.select(
        F.explode(
            F.transform(F.sequence(F.lit(0), F.lit(2)), lambda k: F.add_months("quarter_start", k))
        ).alias("month"),
        "district",
        *[F.col("__m")[c].alias(c) for c in measures],
    )


def build_panel(
    sales: DataFrame,
    mix: DataFrame,
    merchants: DataFrame,
    rent: DataFrame | None = None,
    flow: DataFrame | None = None,
    period: Period | None = None,
    keep_delivered_repeat_rate: bool = False,
) -> DataFrame:
    """Clean, deduplicate and join the raw inputs into the merchant-month panel.

    One row per (merchant_id, month) resolved in both feeds.  Without ``rent`` or
    ``flow`` the context columns are null.  ``period`` limits the months before
    anything else, so windows computed on the result never see earlier history.
    """
    if period is not None:
        sales = sales.filter(period.keep())
        mix = mix.filter(period.keep())
    sales = sales.filter(F.col("month").rlike(MONTH_PATTERN) & F.col("merchant_id").isNotNull())
    mix = mix.filter(F.col("month").rlike(MONTH_PATTERN) & F.col("merchant_id").isNotNull())

    # Joined on the month's text, by which both sides are already dealt out and sorted.
    s = clean_sales(latest_deliveries(sales, ["merchant_id", "month"]).withColumn("__text", F.col("month")), ("__text",))
    m = clean_mix(latest_deliveries(mix, ["merchant_id", "month"]).withColumn("__text", F.col("month")), ("__text",))
    panel = s.join(m.drop("month"), ["merchant_id", "__text"], "inner").filter(F.col("month").isNotNull())
    panel = panel.join(clean_merchants(merchants), "merchant_id", "left")

    for table, measures in ((rent, RENT_MEASURES), (flow, FLOW_MEASURES)):
        if table is None:
            panel = panel.withColumns({c: F.lit(None).cast("double") for c in measures})
        else:
            ctx = broadcast_if_small(context_by_month(table, measures))
            panel = panel.join(ctx, ["month", "district"], "left")

    cols = list(PANEL_COLUMNS)
    if keep_delivered_repeat_rate:
        cols.append(REPEAT_RATE_DELIVERED)
    return panel.select(*cols)
