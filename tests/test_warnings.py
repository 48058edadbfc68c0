"""Jobs on the history of warnings: replayed views against a run over each month's deliveries, and hand-written cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from oracle import duck

from merchwatch.operators import warnings
from merchwatch.plans import warning_queries as wq
from merchwatch.plans.reference_sql import RULE_SCORES_SQL

FEEDS = ("monthly_sales", "customer_mix")


def views(data_dir: str) -> dict:
    """Card A scores of each month, from only what had arrived two months after it began."""
    out = {}
    con = duck(data_dir)
    months = [r[0] for r in con.execute(f"SELECT DISTINCT month FROM ({RULE_SCORES_SQL})").fetchall()]
    months += [dt.date(2022, 7, 1)]
    for month in set(months):
        con = duck(data_dir)
        for feed in FEEDS:
            con.execute(f"CREATE VIEW whole_{feed} AS SELECT * FROM read_parquet('{os.path.join(data_dir, feed)}.parquet')")
            con.execute(f"CREATE OR REPLACE VIEW {feed} AS SELECT * FROM whole_{feed} "
                        f"WHERE received_at < DATE '{month}' + INTERVAL 2 MONTH")
        for mid, m, score, level, _ in con.execute(RULE_SCORES_SQL).fetchall():
            if m == month:
                out[mid, m] = (score, level)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_replayed_views_match_a_run_per_month(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    first = views(data_dir)
    final = {(mid, m): (score, level) for mid, m, score, level, _ in duck(data_dir).execute(RULE_SCORES_SQL).fetchall()}
    rows = wq.warning_revisions(spark, data_dir).collect()
    nothing = (None, None)
    assert {(r.merchant_id, r.month): ((r.first_score, r.first_level), (r.final_score, r.final_level)) for r in rows} == {
        k: (first.get(k, nothing), final.get(k, nothing)) for k in {*first, *final}}
    assert len(rows) == len({*first, *final})
    for r in rows:
        want = ("added" if r.first_level is None else "removed" if r.final_level is None else
                "raised" if r.final_level > r.first_level else "lowered" if r.final_level < r.first_level else "same")
        assert r.change == want
    assert {r.change for r in rows} >= {"added", "same", "raised", "lowered"}


def scored_rows(spark, levels: dict):
    """Made-up rows of card A: (merchant, year, month) to level; the score is 30 times the level."""
    rows = [(mid, dt.date(y, m, 1), "bakery", 30 * level, level) for (mid, y, m), level in levels.items()]
    return spark.createDataFrame(rows, "merchant_id string, month date, industry string, score int, level int")


def test_warnings_before_a_closure(spark):
    levels = {("a", 2024, m): v for m, v in zip(range(1, 7), (2, 1, 2, 3, 0, 0))}
    levels |= {("b", 2023, 11): 3, ("b", 2024, 2): 2, ("c", 2024, 1): 1, ("d", 2024, 5): 3, ("e", 2024, 1): 3}
    merchants = spark.createDataFrame(
        [("a", "20240520"), ("a", "20240520"), ("b", "20240301"), ("c", "20240229"), ("d", "20240531"), ("e", None), ("e2", "20241345")],
        "merchant_id string, closed_on string").selectExpr("*", "'bakery' as industry")
    rows = {r.merchant_id: tuple(r)[3:] for r in warnings.closure_warnings(scored_rows(spark, levels), merchants).collect()}
    day = lambda y, m: dt.date(y, m, 1)
    assert rows == {
        "a": (4, day(2024, 4), 3, day(2024, 3), 2),
        "b": (2, day(2024, 2), 2, day(2023, 11), 4),  # a missing month doesn't break the run
        "c": (1, day(2024, 1), 1, None, None),
        "d": (0, None, None, None, None),  # the month of closing doesn't count
    }


def test_episodes_end_by_recovery_at_the_end_or_with_the_merchant(spark):
    levels = {("a", 2024, m): v for m, v in zip(range(3, 7), (2, 3, 1, 2))} | {("b", 2024, 1): 2, ("b", 2024, 4): 2, ("c", 2024, 6): 0}
    rows = sorted(tuple(r) for r in warnings.warning_episodes(scored_rows(spark, levels)).collect())
    day = lambda m: dt.date(2024, m, 1)
    assert rows == [
        ("a", 1, "bakery", day(3), day(4), 2, 90, day(4), "recovered"),
        ("a", 2, "bakery", day(6), day(6), 1, 60, day(6), "open"),
        ("b", 1, "bakery", day(1), day(4), 2, 60, day(1), "stopped"),
    ]


def test_points_of_all_factors_add_up_to_the_scores(spark, odd_dir):
    scores = {(r[0], r[1]): r[2] for r in duck(odd_dir).execute(RULE_SCORES_SQL).fetchall()}
    months = {}
    for mid, m in sorted(scores):
        months.setdefault(mid, []).append(m)
    latest = max(m for _, m in scores)
    found = {}
    for r in wq.warning_reasons(spark, odd_dir).collect():
        found.setdefault(r.merchant_id, []).append(r)
    assert set(found) == {mid for mid, m in scores if m == latest}
    for mid, rows in found.items():
        assert {r.factor for r in rows} == set(wq.FACTORS) and len(rows) == 6
        assert {r.score for r in rows} == {sum(r.points for r in rows)} == {scores[mid, latest]}
        before = months[mid][-2] if len(months[mid]) > 1 else None
        if before is None:
            assert {r.previous_points for r in rows} == {None}
        else:
            assert sum(r.previous_points for r in rows) == scores[mid, before]
