"""What became of the scorecard's warnings: why they were given, how long they lasted, what later deliveries changed, and
whether they came before a closure.  Each job is a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchwatch.operators import warnings
from merchwatch.operators.panel import clean_merchants
from merchwatch.operators.reports import latest_snapshot
from merchwatch.operators.revisions import first_and_final_scores
from merchwatch.operators.scoring import CARD_A
from merchwatch.operators.windows import by_merchant
from merchwatch.plans.features import rule_scored
from merchwatch.sources.readers import read_inputs

KEY = ["merchant_id", "month"]

# Card A's factors under the names that reports use, in the card's order.
FACTORS = ("sales_trend", "transactions_trend", "customers_trend", "sales_level", "tenure", "repeat_rate")


def warning_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's card A level as first reported and as it is now, and which of them later deliveries changed.

    A month is first reported from what had arrived before the first day of the month after next."""
    inputs = read_inputs(spark, data_dir)
    scores = first_and_final_scores(inputs.monthly_sales, inputs.customer_mix)
    change = (F.when(F.col("first_level").isNull(), "added").when(F.col("final_level").isNull(), "removed")
              .when(F.col("final_level") > F.col("first_level"), "raised")
              .when(F.col("final_level") < F.col("first_level"), "lowered").otherwise("same"))
    names = clean_merchants(inputs.merchants).select("merchant_id", "name", "industry")
    return scores.join(names, "merchant_id", "left").select(
        *KEY, "name", "industry", "first_score", "first_level", "final_score", "final_level", change.alias("change"))


def closure_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether and for how long card A had warned of each merchant that closed."""
    inputs = read_inputs(spark, data_dir)
    return warnings.closure_warnings(rule_scored(inputs), inputs.merchants)


def warning_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unbroken run of card A warnings, its peak, and how it ended."""
    return warnings.warning_episodes(rule_scored(read_inputs(spark, data_dir)))


def warning_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points that each card A factor gives the merchants of the latest month, and gave them in their row before."""
    scored = rule_scored(read_inputs(spark, data_dir))
    points = {f"__{name}": rule.points() for name, rule in zip(FACTORS, CARD_A.rules, strict=True)}
    before = {f"__before_{name}": F.lag(f"__{name}").over(by_merchant()) for name in FACTORS}
    rows = latest_snapshot(scored.withColumns(points).withColumns(before))
    factors = F.array(*[
        F.struct(F.lit(name).alias("factor"), rule.graded().alias("value"), F.col(f"__{name}").alias("points"),
                 F.col(f"__before_{name}").alias("previous_points"))
        for name, rule in zip(FACTORS, CARD_A.rules, strict=True)])
    return rows.select("merchant_id", "score", F.explode(factors).alias("f")).select("merchant_id", "f.*", "score")
