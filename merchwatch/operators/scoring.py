"""Scorecards, alert levels and forward-looking training labels.

A scorecard is data: a list of rules, each reading one column (with a default
for null) and awarding points for the first band that contains the value.  The
score is the sum of points; values are rounded to 9 decimals before any band
test.  Percentile midpoints are ranks where higher is worse (95 = bottom
tenth), and a falling midpoint is scored as a decline, as the feeds' owners
define it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchwatch.functions.levels import level_name, score_to_level
from merchwatch.functions.values import round9
from merchwatch.operators.panel import REPEAT_RATE_DELIVERED
from merchwatch.operators.windows import by_merchant

INF = float("inf")


@dataclass(frozen=True)
class Band:
    """Half-open or closed interval awarding ``points``."""

    low: float
    high: float
    points: int
    low_closed: bool = True
    high_closed: bool = False

    def contains(self, x: Column) -> Column:
        lo = (x >= self.low) if self.low_closed else (x > self.low)
        hi = (x <= self.high) if self.high_closed else (x < self.high)
        conds = []
        if self.low != -INF:
            conds.append(lo)
        if self.high != INF:
            conds.append(hi)
        out = F.lit(True)
        for c in conds:
            out = out & c
        return out


@dataclass(frozen=True)
class Rule:
    column: str
    bands: tuple[Band, ...]
    default: float | None = None

    def graded(self) -> Column:
        """The number that the bands are held against."""
        x = F.col(self.column).cast("double")
        return x if self.default is None else F.coalesce(x, F.lit(float(self.default)))

    def points(self) -> Column:
        x = round9(self.graded())
        expr = None
        for b in self.bands:
            expr = (F.when(b.contains(x), F.lit(b.points)) if expr is None
                    else expr.when(b.contains(x), F.lit(b.points)))
        return expr.otherwise(F.lit(0))


@dataclass(frozen=True)
class Scorecard:
    name: str
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        total = F.lit(0)
        for r in self.rules:
            total = total + r.points()
        return total.cast("int")


def _trend(metric: str, points: tuple[int, int, int]) -> Rule:
    """Trend bands: < -30, [-30, -15), [-15, -5)."""
    return Rule(f"{metric}_trend_3", (
        Band(-INF, -30, points[0]),
        Band(-30, -15, points[1]),
        Band(-15, -5, points[2]),
    ), default=0.0)


# Card A: the model-free warning rule.
CARD_A = Scorecard("A", (
    _trend("sales", (40, 30, 15)),
    _trend("transactions", (30, 20, 10)),
    _trend("customers", (20, 13, 7)),
    Rule("sales", (
        Band(90, INF, 10, low_closed=False),
        Band(75, 90, 7, low_closed=False, high_closed=True),
        Band(50, 75, 3, low_closed=False, high_closed=True),
    ), default=50.0),
    Rule("tenure", (Band(-INF, 6, 5),)),
    Rule(REPEAT_RATE_DELIVERED, (Band(-INF, 10, 5), Band(10, 30, 3)), default=50.0),
))

# Card B: the rule whose levels the hybrid model learns to reproduce.
CARD_B = Scorecard("B", (
    _trend("sales", (40, 30, 15)),
    _trend("transactions", (30, 20, 10)),
    _trend("customers", (20, 13, 7)),
    Rule("sales", (
        Band(90, INF, 10, low_closed=False),
        Band(75, 90, 7, low_closed=False, high_closed=True),
    ), default=50.0),
    Rule(REPEAT_RATE_DELIVERED, (Band(-INF, 10, 5),), default=50.0),
    Rule("sales_streak_0", (Band(3, INF, 10),)),
))


def apply_scorecard(df: DataFrame, card: Scorecard, score: str = "score",
                    level: str = "level", with_name: bool = False) -> DataFrame:
    """Add the card's integer score and its alert level (cuts 25, 50, 75)."""
    df = df.withColumn(score, card.score())
    cols = {level: score_to_level(F.col(score))}
    if with_name:
        cols[f"{level}_name"] = level_name(score_to_level(F.col(score)))
    return df.withColumns(cols)


# Forward-change bands: > 10 -> 0, [-10, 10] -> 1, [-30, -10) -> 2, < -30 -> 3.
FORWARD_CUTS = ((10.0, 0), (-10.0, 1), (-30.0, 2))


def forward_labels(df: DataFrame, horizon: int = 3) -> DataFrame:
    """Add ``forward_change``, ``base_label`` and ``label`` (expects window and
    streak columns: ``sales_streak_5`` and ``customers_pct_3``).

    ``forward_change = (s_h - s) / (s + 1) * 100`` with ``s_h`` the sales
    ``horizon`` rows later.  The label escalates the base label when sales have
    declined (< -5%) for 3 or 5 rows running or customers fell more than 40%
    over 3 rows; it never lowers it, and an unlabelled row stays null.
    """
    ahead = F.lead("sales", horizon).over(by_merchant())
    df = df.withColumn("forward_change", (ahead - F.col("sales")) / (F.col("sales") + 1.0) * 100.0)
    fc = round9("forward_change")
    base = F.when(fc.isNull(), F.lit(None).cast("int"))
    (c0, l0), (c1, l1), (c2, l2) = FORWARD_CUTS
    base = base.when(fc > c0, l0).when(fc >= c1, l1).when(fc >= c2, l2).otherwise(3)
    df = df.withColumn("base_label", base)
    escalated = F.greatest(
        F.col("base_label"),
        F.when(F.col("sales_streak_5") >= 3, F.lit(2)),
        F.when(F.col("sales_streak_5") >= 5, F.lit(3)),
        F.when(round9("customers_pct_3") < -40, F.lit(3)),
    )
    return df.withColumn("label", F.when(F.col("base_label").isNotNull(), escalated).cast("int"))
