"""Splits of stored tables against the general ones, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from merchwatch.operators import splits
from merchwatch.plans.model_queries import checkpointed

MONTHS = [dt.date(2023, m, 1) for m in range(1, 8)]


@pytest.fixture(scope="module")
def rows(spark):
    keys = [(f"{i * 7919 % 1000:03d}é", m, i % 3) for i in range(60) for m in MONTHS[:1 + i % 7]]
    return spark.createDataFrame(keys, "merchant_id string, month date, level int")


def parts(df):
    return {(r.merchant_id, r.month): r.split for r in df.collect()}


@pytest.mark.parametrize("fraction", [0.0, 0.001, 0.5, 0.8, 1.0])
def test_splits_in_place_are_those_of_the_general_functions(rows, fraction):
    assert parts(splits.ordered_split_in_place(rows, fraction)) == parts(splits.ordered_split(rows, fraction))
    assert parts(splits.stratified_split_in_place(rows, "level", fraction)) == parts(splits.stratified_split(rows, "level", fraction))


def test_splits_in_place_move_no_row(rows, capsys):
    """Only keys are shuffled to find the parts; what is returned reads the table once and shuffles nothing."""
    wide = rows.withColumn("more", F.lit("x"))
    for split in (splits.ordered_split_in_place(wide), splits.stratified_split_in_place(wide, "level")):
        split.explain()
        assert "Exchange" not in capsys.readouterr().out


def test_an_empty_table_has_no_parts(rows):
    none = rows.filter("level > 5")
    assert parts(splits.ordered_split_in_place(none)) == parts(splits.stratified_split_in_place(none, "level")) == {}


def test_a_stored_panel_is_read_by_column(rows, capsys):
    checkpointed(rows).select("level").explain()
    assert "ReadSchema: struct<level:int>" in capsys.readouterr().out
