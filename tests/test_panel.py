"""The panel's feeds are shuffled once each, and odd texts keep their meaning."""

from __future__ import annotations

from pyspark.sql import functions as F

from merchwatch.functions.values import band_midpoint, parse_decimal
from merchwatch.operators.panel import build_panel
from merchwatch.sources.schemas import CUSTOMER_MIX, MERCHANTS, MONTHLY_SALES


def test_feeds_are_joined_as_their_deliveries_were_dealt_out(spark, capsys):
    build_panel(*(spark.createDataFrame([], schema) for schema in (MONTHLY_SALES, CUSTOMER_MIX, MERCHANTS))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(merchant_id") == 4  # each feed, the merchants, the panel


def test_band_and_decimal_texts(spark):
    bands = {"1_10%이하": 5.0, "2_10-25%": 17.5, "6_90%초과": 95.0, "하위 10%": 95.0, "x_1_10-25%": None, "2_-10-25%": None,
             "2_10--25%": None, "_-5%이하": -2.5, "2_10-25": None, "10-25%": None, "2_10-25%\n": 17.5, "42": None, "": None, None: None}
    decimals = {" 12.5\t": 12.5, "-.5": -0.5, "5.": 5.0, "1e5": None, "NaN": None, " ": None, "1 2": None, None: None}
    for parse, cases in ((band_midpoint, bands), (parse_decimal, decimals)):
        rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse(F.col("t")).alias("x")).collect()
        assert {r.t: r.x for r in rows} == cases
