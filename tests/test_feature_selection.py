"""Feature selection covers exactly the numeric columns of the feature jobs,
and keeps a feature when fewer than 90% of its rows are null."""

from __future__ import annotations

from pyspark.sql import types as T

from merchwatch.plans import model_queries, panel_queries

SOURCES = ("build_panel", "sales_window_features", "decline_streaks", "customer_mix_features",
           "context_features", "days_since_open", "calendar_parts")
EXCLUDED = {"origin_resident", "origin_worker", "origin_visitor"}
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def test_candidates_are_the_numeric_feature_columns(spark, small_dir):
    numeric = set()
    for name in SOURCES:
        schema = getattr(panel_queries, name)(spark, small_dir).schema
        numeric |= {f.name for f in schema.fields if isinstance(f.dataType, NUMERIC)}
    profile = model_queries.select_features(spark, small_dir).collect()
    assert {r.column_name for r in profile} == numeric - EXCLUDED
    for r in profile:
        assert 0.0 <= r.null_rate <= 1.0
        assert r.selected == (r.null_rate < 0.9)
