"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is one complete query over the raw tables registered as views
under their own names (merchants, monthly_sales, customer_mix, district_rent,
district_flow, level_texts).  They are written independently of the Spark code,
as plain window and group-by SQL, and serve as the tests' statement of the
expected rows.  Shared steps are composed from the CTE text below.
"""

from __future__ import annotations

DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
MONTH_RE = r"[0-9]{4}(0[1-9]|1[0-2])"
CODE = "-999999.9"

BANDS = ("sales", "transactions", "customers", "ticket", "operating_age", "approval")
SHARES = tuple(f"{g}_{b}" for g in ("male", "female") for b in ("1020", "30", "40", "50", "60"))
METRICS4 = ("sales", "transactions", "customers", "ticket")
METRICS3 = ("sales", "transactions", "customers")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _num(x: str) -> str:
    t = _strip(x)
    return f"(CASE WHEN regexp_full_match({t}, '{DEC}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _share(x: str) -> str:
    return f"(CASE WHEN {_num(x)} <> {CODE} THEN {_num(x)} END)"


def _nocode(x: str) -> str:
    return f"(CASE WHEN {x} <> {CODE} THEN {x} END)"


def _band(b: str) -> str:
    r = f"replace(substr({b}, strpos({b}, '_') + 1), '%', '')"
    lo = f"split_part({r}, '-', 1)"
    hi = f"split_part({r}, '-', 2)"
    ncut = f"len(string_split({r}, '-'))"
    at_most = f"regexp_replace({r}, '이하$', '')"
    return f"""(CASE WHEN {b} IS NULL OR {b} = '' THEN NULL
  WHEN contains({b}, '90%초과') OR contains({b}, '하위 10%') THEN 95.0
  WHEN contains({b}, '_') AND contains({b}, '%') THEN (CASE
    WHEN {ncut} = 2 AND regexp_full_match({lo}, '{DEC}') AND regexp_full_match({hi}, '{DEC}')
      THEN (CAST({lo} AS DOUBLE) + CAST({hi} AS DOUBLE)) / 2
    WHEN suffix({r}, '이하') AND regexp_full_match({at_most}, '{DEC}') THEN CAST({at_most} AS DOUBLE) / 2
    END)
  ELSE NULL END)"""


def _latest(table: str, where: str) -> str:
    """Rows of the single distinct latest delivery per key (conflicting keys dropped)."""
    return f"""(SELECT * EXCLUDE (n_latest) FROM (
    SELECT *, count(*) OVER (PARTITION BY merchant_id, month) AS n_latest FROM (
      SELECT DISTINCT * FROM {table}
      WHERE merchant_id IS NOT NULL AND regexp_full_match(month, '{MONTH_RE}') {where}
      QUALIFY received_at = max(received_at) OVER (PARTITION BY merchant_id, month)))
  WHERE n_latest = 1)"""


def _context(table: str, measures: tuple[str, ...]) -> str:
    cols = ", ".join(f"{_nocode(m)} AS {m}" for m in measures)
    pick = ", ".join(f"arg_max({m}, struct_pack({', '.join(measures)})) AS {m}" for m in measures)
    return f"""(SELECT CAST(strptime(quarter, '%Y%m') AS DATE) + to_months(k) AS month, district, {', '.join(measures)}
  FROM (SELECT quarter, district, {pick} FROM (
          SELECT quarter, {_strip('district')} AS district, {cols} FROM {table}
          WHERE regexp_full_match(quarter, '{MONTH_RE}') AND district IS NOT NULL)
        GROUP BY quarter, district) q, range(3) t(k))"""


def panel_ctes(period: str = "", name: str = "panel") -> str:
    """CTEs ``<name>`` (the cleaned panel with context and the delivered repeat
    rate).  ``period`` is an extra SQL condition on the raw month text."""
    where = f"AND ({period})" if period else ""
    bands = ",\n    ".join(f"{_band(b + '_bucket')} AS {b}" for b in BANDS)
    shares = ",\n    ".join(f"{_share(c)} AS {c}" for c in SHARES)
    mix_d = ("repeat_rate", "new_rate", "origin_resident", "origin_worker", "origin_visitor")
    mixd = ", ".join(f"{_nocode(c)} AS {c}" for c in mix_d)
    sales_d = ", ".join(f"{_nocode(c)} AS {c}" for c in ("delivery_share", "industry_rank", "zone_rank"))
    return f"""{name}_s AS (
  SELECT merchant_id, CAST(strptime(month, '%Y%m') AS DATE) AS month,
    {bands},
    {sales_d}
  FROM {_latest('monthly_sales', where)}),
{name}_m AS (
  SELECT merchant_id, CAST(strptime(month, '%Y%m') AS DATE) AS month,
    {shares},
    {mixd}, repeat_rate AS repeat_rate_delivered
  FROM {_latest('customer_mix', where)}),
{name}_mer AS (
  SELECT merchant_id, any_value(name) AS name, any_value(industry) AS industry, any_value(zone) AS zone,
    any_value(city) AS city, any_value({_strip('district')}) AS district, any_value(opened_on) AS opened_on
  FROM merchants WHERE merchant_id IS NOT NULL GROUP BY merchant_id),
{name}_rent AS {_context('district_rent', ('rent_all', 'rent_ground', 'rent_other'))},
{name}_flow AS {_context('district_flow', ('footfall', 'residents', 'workers'))},
{name} AS (
  SELECT s.merchant_id, s.month, d.name, d.industry, d.zone, d.city, d.district, d.opened_on,
    s.* EXCLUDE (merchant_id, month), m.* EXCLUDE (merchant_id, month, repeat_rate_delivered),
    r.rent_all, r.rent_ground, r.rent_other, f.footfall, f.residents, f.workers,
    m.repeat_rate_delivered
  FROM {name}_s s JOIN {name}_m m USING (merchant_id, month)
  LEFT JOIN {name}_mer d ON d.merchant_id = s.merchant_id
  LEFT JOIN {name}_rent r ON r.month = s.month AND r.district = d.district
  LEFT JOIN {name}_flow f ON f.month = s.month AND f.district = d.district)"""


PANEL_OUTPUT = (
    "merchant_id, month, name, industry, zone, city, district, opened_on, "
    + ", ".join(BANDS) + ", delivery_share, industry_rank, zone_rank, " + ", ".join(SHARES)
    + ", repeat_rate, new_rate, origin_resident, origin_worker, origin_visitor, "
    "rent_all, rent_ground, rent_other, footfall, residents, workers"
)

W = "PARTITION BY merchant_id ORDER BY month"


def _frame(n: int) -> str:
    return f"({W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


UPTO = f"({W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def feature_ctes(src: str, name: str = "feat") -> str:
    """CTE ``<name>`` adding tenure, rolling features and streaks to ``src``."""
    l1 = [f"row_number() OVER ({W}) AS tenure"]
    for m in METRICS4:
        l1.append(f"last_value({m} IGNORE NULLS) OVER {UPTO} AS ff_{m}")
        for k in (3, 6):
            l1.append(f"avg({m}) OVER {_frame(k)} AS {m}_ma_{k}")
        l1.append(f"stddev_samp({m}) OVER {_frame(3)} AS {m}_vol_3")
        l1.append(f"max({m}) OVER {_frame(6)} AS {m}_max_6")
    l2 = []
    for m in METRICS4:
        for k in (1, 3, 6):
            base = f"lag(ff_{m}, {k}) OVER ({W})"
            l2.append(f"CASE WHEN {base} <> 0 THEN (ff_{m} / {base} - 1) * 100 END AS {m}_pct_{k}")
        l2.append(f"CASE WHEN {m}_max_6 <> 0 THEN {m} / {m}_max_6 * 100 END AS {m}_peak_ratio_6")
    l3 = []
    for m in METRICS4:
        for k in (3, 6):
            l3.append(f"avg({m}_pct_1) OVER {_frame(k)} AS {m}_trend_{k}")
    for m in METRICS3:
        for nm, thr in (("0", "0"), ("5", "-5")):
            calm = f"NOT coalesce(round({m}_pct_1, 9) < {thr}, false)"
            l3.append(f"max(CASE WHEN {calm} THEN tenure END) OVER {UPTO} AS calm_{m}_{nm}")
    l4 = [f"CAST(tenure - coalesce(calm_{m}_{nm}, 0) AS INTEGER) AS {m}_streak_{nm}"
          for m in METRICS3 for nm in ("0", "5")]
    return f"""{name}_1 AS (SELECT *, {', '.join(l1)} FROM {src}),
{name}_2 AS (SELECT *, {', '.join(l2)} FROM {name}_1),
{name}_3 AS (SELECT *, {', '.join(l3)} FROM {name}_2),
{name} AS (SELECT *, {', '.join(l4)} FROM {name}_3)"""


WINDOW_OUTPUT = ", ".join(
    f"{m}_pct_1, {m}_pct_3, {m}_pct_6, {m}_ma_3, {m}_ma_6, {m}_trend_3, {m}_trend_6, "
    f"{m}_vol_3, {m}_max_6, {m}_peak_ratio_6"
    for m in METRICS4
)
STREAK_OUTPUT = ", ".join(f"{m}_streak_{t}" for m in METRICS3 for t in ("0", "5"))


def _rule_points(card: str) -> str:
    def trend(m, p):
        x = f"round(coalesce({m}_trend_3, 0), 9)"
        return f"(CASE WHEN {x} < -30 THEN {p[0]} WHEN {x} < -15 THEN {p[1]} WHEN {x} < -5 THEN {p[2]} ELSE 0 END)"

    s = "round(coalesce(sales, 50), 9)"
    rr = "round(coalesce(repeat_rate_delivered, 50), 9)"
    parts = [trend("sales", (40, 30, 15)), trend("transactions", (30, 20, 10)), trend("customers", (20, 13, 7))]
    if card == "A":
        parts += [
            f"(CASE WHEN {s} > 90 THEN 10 WHEN {s} > 75 THEN 7 WHEN {s} > 50 THEN 3 ELSE 0 END)",
            "(CASE WHEN tenure < 6 THEN 5 ELSE 0 END)",
            f"(CASE WHEN {rr} < 10 THEN 5 WHEN {rr} < 30 THEN 3 ELSE 0 END)",
        ]
    else:
        parts += [
            f"(CASE WHEN {s} > 90 THEN 10 WHEN {s} > 75 THEN 7 ELSE 0 END)",
            f"(CASE WHEN {rr} < 10 THEN 5 ELSE 0 END)",
            "(CASE WHEN sales_streak_0 >= 3 THEN 10 ELSE 0 END)",
        ]
    return "CAST(" + " + ".join(parts) + " AS INTEGER)"


def _level(x: str) -> str:
    return f"(CASE WHEN {x} < 25 THEN 0 WHEN {x} < 50 THEN 1 WHEN {x} < 75 THEN 2 ELSE 3 END)"


LEVEL_NAME = "(CASE level WHEN 0 THEN '안전' WHEN 1 THEN '주의' WHEN 2 THEN '경고' WHEN 3 THEN '위험' END)"

PERIOD = "month BETWEEN '202301' AND '202412'"


def scored_ctes() -> str:
    """CTEs ``panel``, ``feat`` and ``scored`` (card A score, level, level_name)
    and ``latest`` (rows at the panel's greatest month)."""
    return f"""{panel_ctes()},
{feature_ctes('panel')},
scored0 AS (SELECT *, {_rule_points('A')} AS score FROM feat),
scored1 AS (SELECT *, {_level('score')} AS level FROM scored0),
scored AS (SELECT *, {LEVEL_NAME} AS level_name FROM scored1),
latest AS (SELECT * FROM scored WHERE month = (SELECT max(month) FROM scored))"""


def mix_cols() -> str:
    def tot(g):
        return " + ".join(f"coalesce({g}_{b}, 0)" for b in ("1020", "30", "40", "50", "60"))
    young = "male_1020 + female_1020 + male_30 + female_30"
    middle = "male_40 + female_40 + male_50 + female_50"
    senior = "male_60 + female_60"
    return f"({tot('male')}) AS male_total, ({tot('female')}) AS female_total, " \
           f"({young}) AS young_share, ({middle}) AS middle_share, ({senior}) AS senior_share"


DOMINANT_GENERATION = """(CASE
  WHEN coalesce(young_share, 0) = 0 AND coalesce(middle_share, 0) = 0 AND coalesce(senior_share, 0) = 0 THEN NULL
  WHEN coalesce(young_share, 0) >= greatest(coalesce(middle_share, 0), coalesce(senior_share, 0)) THEN '2030'
  WHEN coalesce(middle_share, 0) >= coalesce(senior_share, 0) THEN '4050'
  ELSE '60+' END)"""


def _entropy() -> str:
    xs = [f"coalesce({c}, 0)" for c in SHARES]
    total = " + ".join(xs)
    terms = []
    for x in xs:
        p = f"({x} / ({total} + 1e-10))"
        terms.append(f"(CASE WHEN {p} > 0 THEN {p} * log2({p} + 1e-10) ELSE 0 END)")
    return "(0 - " + " - ".join(terms) + ")"


def mix_feature_ctes(src: str, name: str = "mixf") -> str:
    diffs = []
    for g in ("young", "middle", "senior"):
        for k in (1, 3):
            diffs.append(f"{g}_share - lag({g}_share, {k}) OVER ({W}) AS {g}_diff_{k}")
    return f"""{name}_1 AS (SELECT *, {mix_cols()}, {_entropy()} AS mix_entropy FROM {src}),
{name} AS (SELECT *, {DOMINANT_GENERATION} AS dominant_generation, {', '.join(diffs)} FROM {name}_1)"""


def _age_band(g: str) -> str:
    vals = [(b, f"coalesce({g}_{b}, 0)") for b in ("1020", "30", "40", "50", "60")]
    top = "greatest(" + ", ".join(v for _, v in vals) + ")"
    all_zero = " AND ".join(f"{v} = 0" for _, v in vals)
    whens = " ".join(f"WHEN {v} = {top} THEN '{b}'" for b, v in vals)
    return f"(CASE WHEN {all_zero} THEN 'no data' {whens} END)"


# -- panel and features -------------------------------------------------------

BUILD_PANEL_SQL = f"WITH {panel_ctes()} SELECT {PANEL_OUTPUT} FROM panel"

SALES_WINDOW_FEATURES_SQL = (
    f"WITH {panel_ctes()}, {feature_ctes('panel')} "
    f"SELECT merchant_id, month, CAST(tenure AS INTEGER) AS tenure, {WINDOW_OUTPUT} FROM feat"
)

DECLINE_STREAKS_SQL = (
    f"WITH {panel_ctes()}, {feature_ctes('panel')} SELECT merchant_id, month, {STREAK_OUTPUT} FROM feat"
)

CUSTOMER_MIX_FEATURES_SQL = (
    f"WITH {panel_ctes(PERIOD)}, {mix_feature_ctes('panel')} "
    "SELECT merchant_id, month, male_total, female_total, young_share, middle_share, senior_share, "
    "dominant_generation, mix_entropy, young_diff_1, young_diff_3, middle_diff_1, middle_diff_3, "
    "senior_diff_1, senior_diff_3 FROM mixf"
)

DOMINANT_AGE_BANDS_SQL = (
    f"WITH {panel_ctes()} SELECT merchant_id, month, {_age_band('male')} AS male_band, "
    f"{_age_band('female')} AS female_band FROM panel"
)


def _ctx_pct(col: str) -> str:
    return f"""CASE WHEN lag(ff_{col}, 3) OVER ({W}) <> 0
  THEN (ff_{col} / lag(ff_{col}, 3) OVER ({W}) - 1) * 100 END"""


CONTEXT_FEATURES_SQL = f"""WITH {panel_ctes(PERIOD)},
c1 AS (SELECT *, last_value(rent_all IGNORE NULLS) OVER {UPTO} AS ff_rent_all,
  last_value(footfall IGNORE NULLS) OVER {UPTO} AS ff_footfall FROM panel)
SELECT merchant_id, month,
  CASE WHEN rent_all / 1000 + 1 <> 0 THEN sales / (rent_all / 1000 + 1) END AS rent_efficiency_1000,
  CASE WHEN rent_all / 10000 + 1 <> 0 THEN sales / (rent_all / 10000 + 1) END AS rent_efficiency_10000,
  CASE WHEN footfall / 1000 + 1 <> 0 THEN sales / (footfall / 1000 + 1) END AS footfall_efficiency,
  CASE WHEN residents + workers + 1 <> 0 THEN residents / (residents + workers + 1) END * 100 AS resident_share,
  CASE WHEN residents + workers + 1 <> 0 THEN workers / (residents + workers + 1) END * 100 AS worker_share,
  {_ctx_pct('rent_all')} AS rent_pct_3,
  {_ctx_pct('footfall')} AS footfall_pct_3
FROM c1"""

DAYS_SINCE_OPEN_SQL = f"""WITH {panel_ctes()}
SELECT merchant_id, month,
  CAST(CASE WHEN regexp_full_match(opened_on, '[0-9]{{8}}') AND try_strptime(opened_on, '%Y%m%d') IS NOT NULL
    THEN month - CAST(try_strptime(opened_on, '%Y%m%d') AS DATE) END AS INTEGER) AS days_since_open
FROM panel"""

CALENDAR_PARTS_SQL = f"""WITH {panel_ctes()}
SELECT merchant_id, month, CAST(month(month) AS INTEGER) AS month_of_year,
  CAST(quarter(month) AS INTEGER) AS quarter, CAST(year(month) AS INTEGER) AS year,
  CAST(year(month) AS VARCHAR) || '-Q' || CAST(quarter(month) AS VARCHAR) AS year_quarter
FROM panel"""

FORWARD_LABELS_SQL = f"""WITH {panel_ctes(PERIOD)}, {feature_ctes('panel')},
fl AS (SELECT *, (lead(sales, 3) OVER ({W}) - sales) / (sales + 1) * 100 AS forward_change FROM feat),
fb AS (SELECT *, CASE WHEN forward_change IS NULL THEN NULL
  WHEN round(forward_change, 9) > 10 THEN 0 WHEN round(forward_change, 9) >= -10 THEN 1
  WHEN round(forward_change, 9) >= -30 THEN 2 ELSE 3 END AS base_label FROM fl)
SELECT merchant_id, month, forward_change, CAST(base_label AS INTEGER) AS base_label,
  CAST(CASE WHEN base_label IS NULL THEN NULL ELSE greatest(base_label,
    CASE WHEN sales_streak_5 >= 3 THEN 2 ELSE 0 END,
    CASE WHEN sales_streak_5 >= 5 THEN 3 ELSE 0 END,
    CASE WHEN round(customers_pct_3, 9) < -40 THEN 3 ELSE 0 END) END AS INTEGER) AS label
FROM fb"""

RECENT_GENDER_MIX_SQL = f"""WITH {panel_ctes()},
t AS (SELECT merchant_id, month, {mix_cols()} FROM panel
  QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY month DESC) <= 3)
SELECT merchant_id, round(avg(male_total), 9) AS male_avg_3, round(avg(female_total), 9) AS female_avg_3
FROM t GROUP BY merchant_id"""

PEER_RELATIVE_SQL = f"""WITH {panel_ctes()},
peer AS (SELECT industry, month, avg(sales) AS ps, avg(transactions) AS pt, avg(customers) AS pc
  FROM panel WHERE industry IS NOT NULL GROUP BY industry, month)
SELECT p.merchant_id, p.month,
  p.sales - ps AS sales_diff, CASE WHEN ps <> 0 THEN p.sales / ps END AS sales_ratio,
  p.transactions - pt AS transactions_diff, CASE WHEN pt <> 0 THEN p.transactions / pt END AS transactions_ratio,
  p.customers - pc AS customers_diff, CASE WHEN pc <> 0 THEN p.customers / pc END AS customers_ratio
FROM panel p LEFT JOIN peer ON peer.industry = p.industry AND peer.month = p.month"""

DISTRICT_CONTEXT_COVERAGE_SQL = f"""WITH {panel_ctes()}
SELECT month, count(*) AS rows, count(rent_all) AS rent_rows, count(footfall) AS flow_rows,
  count(rent_all) * 100.0 / count(*) AS rent_pct, count(footfall) * 100.0 / count(*) AS flow_pct
FROM panel GROUP BY month"""

PANEL_PROFILE_SQL = f"""WITH {panel_ctes()},
g AS (SELECT *, {DOMINANT_GENERATION} AS dominant_generation FROM (SELECT *, {mix_cols()} FROM panel))
SELECT count(*) AS rows, min(month) AS first_month, max(month) AS last_month,
  count(DISTINCT merchant_id) AS merchants,
  count(*) FILTER (WHERE dominant_generation IS NULL) AS no_generation_rows,
  count(*) FILTER (WHERE dominant_generation IS NULL) * 100.0 / count(*) AS no_generation_pct
FROM g"""

MONTHLY_GENERATION_MIX_SQL = f"""WITH {panel_ctes(PERIOD)}, {mix_feature_ctes('panel')}
SELECT month, round(avg(young_share), 9) AS young_share, round(avg(middle_share), 9) AS middle_share,
  round(avg(senior_share), 9) AS senior_share FROM mixf GROUP BY month"""

MONTHLY_SEGMENT_MIX_SQL = f"""WITH {panel_ctes(PERIOD)}
SELECT month, segment, round(avg(v), 9) AS mean_share FROM (
  UNPIVOT (SELECT month, {', '.join(SHARES)} FROM panel) ON {', '.join(SHARES)} INTO NAME segment VALUE v)
GROUP BY month, segment
UNION ALL
SELECT DISTINCT p.month, s.segment, NULL FROM panel p,
  (SELECT unnest([{', '.join("'" + s + "'" for s in SHARES)}]) AS segment) s
WHERE NOT EXISTS (SELECT 1 FROM panel q WHERE q.month = p.month AND (
  CASE s.segment {' '.join(f"WHEN '{c}' THEN q.{c}" for c in SHARES)} END) IS NOT NULL)"""

# -- card A and reports ---------------------------------------------------------

RULE_SCORES_SQL = f"WITH {scored_ctes()} SELECT merchant_id, month, score, CAST(level AS INTEGER) AS level, level_name FROM scored"

LABEL_SCORES_SQL = f"""WITH {panel_ctes()}, {feature_ctes('panel')},
b AS (SELECT *, {_rule_points('B')} AS score FROM feat)
SELECT merchant_id, month, score, CAST({_level('score')} AS INTEGER) AS level FROM b"""

LATEST_SNAPSHOT_SQL = f"WITH {scored_ctes()} SELECT merchant_id, month, score, CAST(level AS INTEGER) AS level FROM latest"

RULE_WARNING_JOB_SQL = f"""WITH {scored_ctes()}
SELECT merchant_id, name, zone, city, CAST(level AS INTEGER) AS level, level_name, score,
  sales, transactions, customers, sales_trend_3, transactions_trend_3, customers_trend_3,
  CAST(tenure AS INTEGER) AS tenure
FROM latest"""

TOP_RISK_SQL = f"""WITH {scored_ctes()}
SELECT CAST(row_number() OVER (ORDER BY score DESC, merchant_id) AS INTEGER) AS rank,
  merchant_id, name, industry, zone, score, CAST(level AS INTEGER) AS level
FROM latest ORDER BY score DESC, merchant_id LIMIT 20"""

INDUSTRY_RISK_SQL = f"""WITH {scored_ctes()},
g AS (SELECT industry, count(*) AS merchants, avg(score) AS mean_score FROM latest
  WHERE industry IS NOT NULL GROUP BY industry)
SELECT CAST(row_number() OVER (ORDER BY mean_score DESC, industry) AS INTEGER) AS rank,
  industry, merchants, mean_score, CAST({_level('round(mean_score, 9)')} AS INTEGER) AS band
FROM g ORDER BY mean_score DESC, industry LIMIT 15"""

TOP_RISK_HISTORIES_SQL = f"""WITH {scored_ctes()},
top3 AS (SELECT merchant_id FROM latest ORDER BY score DESC, merchant_id LIMIT 3)
SELECT merchant_id, month, sales, sales_trend_3, score, CAST(level AS INTEGER) AS level
FROM scored WHERE merchant_id IN (SELECT merchant_id FROM top3)"""

MERCHANT_HISTORY_SQL = f"""WITH {scored_ctes()},
top1 AS (SELECT merchant_id FROM latest ORDER BY score DESC, merchant_id LIMIT 1)
SELECT month, sales, transactions, customers, sales_trend_3, transactions_trend_3, customers_trend_3,
  score, CAST(level AS INTEGER) AS level
FROM scored WHERE merchant_id IN (SELECT merchant_id FROM top1)"""

LEVEL_DISTRIBUTION_SQL = f"""WITH {scored_ctes()},
lv AS (SELECT unnest([0, 1, 2, 3]) AS level),
sc AS (SELECT 'latest' AS scope, level FROM latest UNION ALL SELECT 'all', level FROM scored),
sz AS (SELECT 'latest' AS scope UNION ALL SELECT 'all'),
c AS (SELECT sz.scope, CAST(lv.level AS INTEGER) AS level,
  (SELECT count(*) FROM sc WHERE sc.scope = sz.scope AND sc.level = lv.level) AS count,
  (SELECT count(*) FROM sc WHERE sc.scope = sz.scope) AS total FROM sz, lv)
SELECT scope, level, count, CASE WHEN total > 0 THEN count * 100.0 / total ELSE 0 END AS pct FROM c"""

SCORE_STATS_SQL = f"""WITH {scored_ctes()}
SELECT count(*) AS merchants, avg(score) AS mean_score, CAST(median(score) AS DOUBLE) AS median_score,
  min(score) AS min_score, max(score) AS max_score FROM latest"""

MONTHLY_LEVEL_COUNTS_SQL = f"""WITH {scored_ctes()}
SELECT month, count(*) FILTER (WHERE level = 0) AS level_0, count(*) FILTER (WHERE level = 1) AS level_1,
  count(*) FILTER (WHERE level = 2) AS level_2, count(*) FILTER (WHERE level = 3) AS level_3
FROM scored GROUP BY month"""

MONTHLY_KPIS_SQL = f"""WITH {scored_ctes()}
SELECT month, avg(sales) AS mean_sales, avg(transactions) AS mean_transactions,
  avg(customers) AS mean_customers, avg(score) AS mean_score, count(DISTINCT merchant_id) AS merchants
FROM scored GROUP BY month"""

QUARTERLY_RISK_SQL = f"""WITH {scored_ctes()},
q AS (SELECT CAST(year(month) AS VARCHAR) || '-Q' || CAST(quarter(month) AS VARCHAR) AS year_quarter,
  count(*) AS rows, avg(score) AS mean_score FROM scored GROUP BY 1)
SELECT year_quarter, rows, mean_score,
  CASE WHEN mean_score < 33 THEN 'low' WHEN mean_score < 66 THEN 'medium' ELSE 'high' END AS band FROM q"""

SCORE_HISTOGRAM_SQL = f"""WITH {scored_ctes()},
b AS (SELECT CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
  CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi FROM latest),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 30 AS lower, lo + i * (hi - lo) / 30 AS upper
  FROM b, range(1, 31) t(i)),
x AS (SELECT CAST(least(floor((score - lo) / ((hi - lo) / 30)) + 1, 30) AS INTEGER) AS bin FROM latest, b)
SELECT bins.bin, lower, upper, (SELECT count(*) FROM x WHERE x.bin = bins.bin) AS count FROM bins"""

LEVEL_TRANSITIONS_SQL = f"""WITH {scored_ctes()},
p AS (SELECT lag(level) OVER ({W}) AS from_level, level AS to_level FROM scored),
g AS (SELECT a.l AS from_level, b.l AS to_level FROM (SELECT unnest([0,1,2,3]) AS l) a, (SELECT unnest([0,1,2,3]) AS l) b),
c AS (SELECT g.from_level, g.to_level,
  (SELECT count(*) FROM p WHERE p.from_level = g.from_level AND p.to_level = g.to_level) AS count FROM g)
SELECT CAST(from_level AS INTEGER) AS from_level, CAST(to_level AS INTEGER) AS to_level, count,
  CASE WHEN sum(count) OVER (PARTITION BY from_level) > 0
    THEN count / sum(count) OVER (PARTITION BY from_level) END AS share
FROM c"""

STATUS_CARD_SQL = f"""WITH {scored_ctes()},
mx AS (SELECT *, {mix_cols()} FROM scored),
rec AS (SELECT merchant_id, round(avg(male_total), 9) AS male_avg_3, round(avg(female_total), 9) AS female_avg_3 FROM (
  SELECT * FROM mx QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY month DESC) <= 3)
  GROUP BY merchant_id),
last AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY month DESC) = 1)
SELECT l.merchant_id, month, name, industry, zone, city, CAST(level AS INTEGER) AS level, score,
  sales_trend_3, transactions_trend_3, customers_trend_3, sales_streak_5 AS sales_streak,
  CAST(tenure AS INTEGER) AS tenure, male_avg_3, female_avg_3
FROM last l LEFT JOIN rec USING (merchant_id)"""

RISK_BY_GENERATION_SQL = f"""WITH {scored_ctes()}, {panel_ctes(PERIOD, 'pp')}, {mix_feature_ctes('pp')},
j AS (SELECT l.score, coalesce(m.dominant_generation, 'no data') AS g FROM latest l
  LEFT JOIN mixf m ON m.merchant_id = l.merchant_id AND m.month = l.month)
SELECT g AS dominant_generation, count(*) AS merchants, avg(score) AS mean_score,
  round_even(avg(score), 1) AS mean_score_1dp FROM j GROUP BY g"""

GENDER_MIX_SQL = f"""WITH {scored_ctes()}, {panel_ctes(PERIOD, 'pp')}, {mix_feature_ctes('pp')}
SELECT round(avg(coalesce(m.male_total, 0)), 9) AS male_share,
  round(avg(coalesce(m.female_total, 0)), 9) AS female_share
FROM latest l LEFT JOIN mixf m ON m.merchant_id = l.merchant_id AND m.month = l.month"""

GENDER_AGE_MATRIX_SQL = f"""WITH {scored_ctes()},
cells AS (SELECT g AS gender, b AS band FROM (SELECT unnest(['male', 'female']) AS g),
  (SELECT unnest(['1020', '30', '40', '50', '60']) AS b))
SELECT gender, band, (SELECT round(avg(CASE cells.gender || '_' || cells.band
  {' '.join(f"WHEN '{c}' THEN l.{c}" for c in SHARES)} END), 9) FROM latest l) AS mean_share FROM cells"""

RISK_BY_AGE_BAND_SQL = f"""WITH {scored_ctes()},
b AS (SELECT score, {_age_band('male')} AS male_band, {_age_band('female')} AS female_band FROM latest)
SELECT 'male' AS gender, male_band AS band, count(*) AS merchants, avg(score) AS mean_score FROM b GROUP BY male_band
UNION ALL
SELECT 'female', female_band, count(*), avg(score) FROM b GROUP BY female_band"""

LEVEL_NAMES_SQL = f"""SELECT level, {LEVEL_NAME} AS name,
  (CASE level WHEN 0 THEN 'green' WHEN 1 THEN 'yellow' WHEN 2 THEN 'orange' WHEN 3 THEN 'red' END) AS colour,
  (CASE level WHEN 0 THEN '🟢' WHEN 1 THEN '🟡' WHEN 2 THEN '🟠' WHEN 3 THEN '🔴' END) AS icon,
  diagnosis, advice FROM level_texts"""

RECOMMENDED_ACTION_SQL = f"""WITH {scored_ctes()}
SELECT l.merchant_id, CAST(l.level AS INTEGER) AS level, t.diagnosis, t.advice
FROM latest l LEFT JOIN level_texts t ON t.level = l.level"""

SITUATION_TEXT_SQL = f"""WITH {scored_ctes()}, {panel_ctes(PERIOD, 'pp')}, {mix_feature_ctes('pp')},
{feature_ctes('mixf', 'pf')},
j AS (SELECT l.merchant_id, l.level, coalesce(f.dominant_generation, 'no data') AS g,
  CASE WHEN f.sales_pct_3 IS NULL THEN 'n/a' ELSE printf('%.1f', round_even(f.sales_pct_3, 1) + 0.0) END AS x
  FROM latest l LEFT JOIN pf f ON f.merchant_id = l.merchant_id AND f.month = l.month)
SELECT merchant_id, CAST(level AS INTEGER) AS level,
  CASE WHEN level >= 2 THEN 'Declining: sales ' || x || '% over 3 months; main customers ' || g || '.'
    ELSE 'Stable: main customers ' || g || '.' END AS situation
FROM j"""

# -- data quality -----------------------------------------------------------------


def _feed_load_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, sum(rows) AS rows_read,
  sum(CASE WHEN usable AND n_latest = 1 THEN 1 ELSE 0 END) AS rows_kept,
  sum(CASE WHEN usable AND n_latest = 1 THEN rows - 1 ELSE 0 END) AS rows_duplicate,
  sum(CASE WHEN NOT usable OR n_latest > 1 THEN rows ELSE 0 END) AS rows_quarantined
FROM (
  SELECT k.merchant_id, k.month, k.usable, k.rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} u
     WHERE u.merchant_id = k.merchant_id AND u.month = k.month AND u.received_at = k.mx)) AS n_latest
  FROM (SELECT merchant_id, month,
      coalesce(merchant_id IS NOT NULL AND regexp_full_match(month, '{MONTH_RE}'), false) AS usable,
      count(*) AS rows, max(received_at) AS mx
    FROM {table} GROUP BY ALL) k)"""


def _keyed_load_sql(table: str, key: str, usable: str) -> str:
    return f"""SELECT '{table}' AS table_name, sum(rows) AS rows_read,
  sum(CASE WHEN usable THEN 1 ELSE 0 END) AS rows_kept,
  sum(CASE WHEN usable THEN rows - 1 ELSE 0 END) AS rows_duplicate,
  sum(CASE WHEN usable THEN 0 ELSE rows END) AS rows_quarantined
FROM (SELECT {key}, coalesce({usable}, false) AS usable, count(*) AS rows FROM {table} GROUP BY ALL)"""


LOAD_INPUTS_SQL = " UNION ALL ".join([
    "SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_kept AS BIGINT) AS rows_kept, "
    "CAST(rows_duplicate AS BIGINT) AS rows_duplicate, CAST(rows_quarantined AS BIGINT) AS rows_quarantined "
    f"FROM ({q})"
    for q in (
        _keyed_load_sql("merchants", "merchant_id", "merchant_id IS NOT NULL"),
        _feed_load_sql("monthly_sales"),
        _feed_load_sql("customer_mix"),
        _keyed_load_sql("district_rent", f"quarter, {_strip('district')} AS d",
                        f"regexp_full_match(quarter, '{MONTH_RE}') AND district IS NOT NULL"),
        _keyed_load_sql("district_flow", f"quarter, {_strip('district')} AS d",
                        f"regexp_full_match(quarter, '{MONTH_RE}') AND district IS NOT NULL"),
    )
])


def _dq(feed: str, text_cols: dict, numeric: tuple) -> list[str]:
    out = []
    for c, parse in text_cols.items():
        blank = f"regexp_full_match({c}, '\\s*')"
        t = _strip(c)
        code = f"(regexp_full_match({t}, '{DEC}') AND TRY_CAST({t} AS DOUBLE) = {CODE})"
        out.append(f"""SELECT '{feed}' AS feed, '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE {blank}) AS blanks,
  count(*) FILTER (WHERE {code}) AS sentinels,
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {blank} AND NOT coalesce({code}, false) AND {parse(c)} IS NULL) AS bad
FROM {feed}""")
    for c in numeric:
        out.append(f"""SELECT '{feed}', '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL), 0,
  count(*) FILTER (WHERE {c} = {CODE}), 0 FROM {feed}""")
    return out


DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    _dq("monthly_sales", {f"{b}_bucket": _band for b in BANDS}, ("delivery_share", "industry_rank", "zone_rank"))
    + _dq("customer_mix", {c: _num for c in SHARES},
          ("repeat_rate", "new_rate", "origin_resident", "origin_worker", "origin_visitor"))
)

LATE_DELIVERY_PROFILE_SQL = """WITH r AS (SELECT *, (CAST(strptime(month, '%Y%m') AS DATE) + INTERVAL 1 MONTH + INTERVAL 60 DAY) AS due
  FROM monthly_sales),
k AS (SELECT month, merchant_id, (SELECT count(*) FROM (SELECT DISTINCT * FROM monthly_sales u
    WHERE u.month = r.month AND u.merchant_id = r.merchant_id)) AS d
  FROM (SELECT DISTINCT month, merchant_id FROM monthly_sales) r)
SELECT r.month, count(*) AS rows, count(*) FILTER (WHERE received_at >= due) AS late_rows,
  count(DISTINCT merchant_id) AS keys,
  (SELECT count(*) FROM k WHERE k.month = r.month AND k.d >= 2) AS restated_keys
FROM r GROUP BY r.month"""


def _quarantine(feed: str) -> str:
    return f"""SELECT '{feed}' AS feed, merchant_id, month, rows, distinct_latest, latest_at FROM (
  SELECT merchant_id, month, count(*) AS rows, max(received_at) AS latest_at FROM {feed}
  WHERE merchant_id IS NOT NULL AND regexp_full_match(month, '{MONTH_RE}') GROUP BY ALL) k,
  LATERAL (SELECT count(*) AS distinct_latest FROM (SELECT DISTINCT * FROM {feed} u
    WHERE u.merchant_id = k.merchant_id AND u.month = k.month AND u.received_at = k.latest_at))
WHERE distinct_latest >= 2"""


QUARANTINE_REPORT_SQL = f"{_quarantine('monthly_sales')} UNION ALL {_quarantine('customer_mix')}"

DECODE_BUCKETS_SQL = f"""SELECT band, {_band('band')} AS midpoint, count(*) AS occurrences FROM (
  {' UNION ALL '.join(f"SELECT {b}_bucket AS band FROM monthly_sales" for b in BANDS)})
GROUP BY band"""


ATTACH_ANALYSIS_SQL = f"""WITH {scored_ctes()},
top AS (SELECT merchant_id FROM latest ORDER BY score DESC, merchant_id LIMIT 20),
resp AS (SELECT merchant_id, response FROM analysis_responses WHERE kind = 'risk'
  QUALIFY row_number() OVER (PARTITION BY merchant_id
    ORDER BY received_at DESC, length(response) DESC NULLS LAST, response ASC NULLS LAST) = 1)
SELECT l.merchant_id,
  CASE WHEN l.merchant_id IN (SELECT merchant_id FROM top) THEN coalesce(
    nullif({_strip('r.response')}, ''), t.diagnosis || ' ' || t.advice) END AS analysis
FROM latest l LEFT JOIN resp r ON r.merchant_id = l.merchant_id LEFT JOIN level_texts t ON t.level = l.level"""


def split_ctes() -> str:
    """CTEs ``labelled`` (forward labels with tenure >= 3 on the 2023-2024 panel)
    and ``split`` (first floor(0.8 n) rows in merchant-then-month order train)."""
    return f"""{panel_ctes(PERIOD, 'pp')}, {feature_ctes('pp', 'pf')},
fl AS (SELECT *, (lead(sales, 3) OVER ({W}) - sales) / (sales + 1) * 100 AS fc FROM pf),
fb AS (SELECT *, CASE WHEN fc IS NULL THEN NULL WHEN round(fc, 9) > 10 THEN 0
  WHEN round(fc, 9) >= -10 THEN 1 WHEN round(fc, 9) >= -30 THEN 2 ELSE 3 END AS base FROM fl),
labelled AS (SELECT merchant_id, month, CAST(greatest(base,
    CASE WHEN sales_streak_5 >= 3 THEN 2 ELSE 0 END, CASE WHEN sales_streak_5 >= 5 THEN 3 ELSE 0 END,
    CASE WHEN round(customers_pct_3, 9) < -40 THEN 3 ELSE 0 END) AS INTEGER) AS label
  FROM fb WHERE base IS NOT NULL AND tenure >= 3),
split AS (SELECT merchant_id, month, label, CASE WHEN row_number() OVER (ORDER BY merchant_id, month)
    <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split FROM labelled)"""


ORDERED_SPLIT_SQL = f"WITH {split_ctes()} SELECT merchant_id, month, label, split FROM split"

CLASS_WEIGHTS_SQL = f"""WITH {split_ctes()},
c AS (SELECT label, count(*) AS rows FROM split WHERE split = 'train' GROUP BY label)
SELECT label, CAST(rows AS BIGINT) AS rows,
  (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c"""


def _rule_vs_label_ctes() -> str:
    return f"""{scored_ctes()}, {split_ctes()},
pairs AS (SELECT s.label AS actual, CAST(r.level AS INTEGER) AS predicted FROM split s
  JOIN scored r ON r.merchant_id = s.merchant_id AND r.month = s.month WHERE s.split = 'test')"""


CONFUSION_MATRIX_SQL = f"""WITH {_rule_vs_label_ctes()}
SELECT a.actual, {", ".join(f"CAST(count(p.predicted) FILTER (WHERE p.predicted = {k}) AS BIGINT) AS pred_{k}" for k in range(4))}
FROM (SELECT unnest([0, 1, 2, 3]) AS actual) a LEFT JOIN pairs p ON p.actual = a.actual
GROUP BY a.actual"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_rule_vs_label_ctes()},
per AS (SELECT c.k, (SELECT count(*) FROM pairs WHERE actual = c.k AND predicted = c.k) AS tp,
    (SELECT count(*) FROM pairs WHERE predicted = c.k) AS npred,
    (SELECT count(*) FROM pairs WHERE actual = c.k) AS support
  FROM (SELECT unnest([0, 1, 2, 3]) AS k) c),
m AS (SELECT k, support, CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS p,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS r FROM per),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m),
tot AS (SELECT sum(support) AS n, (SELECT count(*) FROM pairs WHERE actual = predicted) AS hit FROM f)
SELECT CAST(k AS VARCHAR) AS class, p AS precision, r AS recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', CASE WHEN n = 0 THEN 0.0 ELSE hit / n END, CASE WHEN n = 0 THEN 0.0 ELSE hit / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE hit / n END, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT 'macro', avg(p), avg(r), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL SELECT 'weighted', CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(p * support) / sum(support) END,
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(r * support) / sum(support) END,
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END, CAST(sum(support) AS BIGINT) FROM f"""

def _category_cells() -> str:
    cells = [("industry", "industry"), ("zone", "zone"), ("month_of_year", "month(month)"),
             ("quarter", "quarter(month)"), ("year", "year(month)"), ("dominant_generation", "dominant_generation")]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, coalesce(CAST({expr} AS VARCHAR), 'Unknown') AS value FROM mixf"
        for name, expr in cells)


ENCODE_CATEGORIES_SQL = f"""WITH {panel_ctes(PERIOD, 'pp')}, {mix_feature_ctes('pp')},
counted AS (SELECT column_name, value, count(*) AS rows FROM ({_category_cells()}) GROUP BY ALL)
SELECT column_name, value, CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code,
  CAST(rows AS BIGINT) AS rows FROM counted"""

CLOSURE_WARNINGS_SQL = f"""WITH {scored_ctes()},
closed AS (SELECT merchant_id, any_value(industry) AS industry, any_value(CAST(try_strptime(closed_on, '%Y%m%d') AS DATE)) AS closed_on
  FROM merchants WHERE regexp_full_match(closed_on, '[0-9]{{8}}') AND try_strptime(closed_on, '%Y%m%d') IS NOT NULL GROUP BY merchant_id),
seen AS (SELECT c.*, s.month, s.level FROM closed c LEFT JOIN scored s
  ON s.merchant_id = c.merchant_id AND s.month < date_trunc('month', c.closed_on)),
run AS (SELECT *, bool_and(level >= 2) OVER (PARTITION BY merchant_id ORDER BY month DESC) AS unbroken FROM seen)
SELECT merchant_id, any_value(industry) AS industry, any_value(closed_on) AS closed_on, count(month) AS observed, max(month) AS last_month,
  CAST(arg_max(level, month) AS INTEGER) AS last_level, min(month) FILTER (unbroken) AS warned_since,
  CAST(datediff('month', min(month) FILTER (unbroken), any_value(closed_on)) AS INTEGER) AS lead_months
FROM run GROUP BY merchant_id"""

WARNING_EPISODES_SQL = f"""WITH {scored_ctes()},
numbered AS (SELECT *, row_number() OVER ({W}) AS n, lead(month) OVER ({W}) IS NULL AS final FROM scored),
runs AS (SELECT *, n - row_number() OVER ({W}) AS run FROM numbered WHERE level >= 2)
SELECT merchant_id, CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY min(month)) AS INTEGER) AS episode,
  any_value(industry) AS industry, min(month) AS started, max(month) AS ended, count(*) AS warned_rows, max(score) AS peak_score,
  arg_max(month, (score, -epoch(month))) AS peak_month, CASE WHEN NOT bool_or(final) THEN 'recovered'
    WHEN max(month) = (SELECT max(month) FROM scored) THEN 'open' ELSE 'stopped' END AS outcome
FROM runs GROUP BY merchant_id, run"""

REFERENCE_SQL: dict[str, str] = {
    "closure_warnings": CLOSURE_WARNINGS_SQL,
    "warning_episodes": WARNING_EPISODES_SQL,
    "build_panel": BUILD_PANEL_SQL,
    "sales_window_features": SALES_WINDOW_FEATURES_SQL,
    "decline_streaks": DECLINE_STREAKS_SQL,
    "customer_mix_features": CUSTOMER_MIX_FEATURES_SQL,
    "dominant_age_bands": DOMINANT_AGE_BANDS_SQL,
    "context_features": CONTEXT_FEATURES_SQL,
    "days_since_open": DAYS_SINCE_OPEN_SQL,
    "calendar_parts": CALENDAR_PARTS_SQL,
    "forward_labels": FORWARD_LABELS_SQL,
    "recent_gender_mix": RECENT_GENDER_MIX_SQL,
    "peer_relative": PEER_RELATIVE_SQL,
    "district_context_coverage": DISTRICT_CONTEXT_COVERAGE_SQL,
    "panel_profile": PANEL_PROFILE_SQL,
    "monthly_generation_mix": MONTHLY_GENERATION_MIX_SQL,
    "monthly_segment_mix": MONTHLY_SEGMENT_MIX_SQL,
    "rule_scores": RULE_SCORES_SQL,
    "label_scores": LABEL_SCORES_SQL,
    "latest_snapshot": LATEST_SNAPSHOT_SQL,
    "rule_warning_job": RULE_WARNING_JOB_SQL,
    "top_risk": TOP_RISK_SQL,
    "industry_risk": INDUSTRY_RISK_SQL,
    "top_risk_histories": TOP_RISK_HISTORIES_SQL,
    "merchant_history": MERCHANT_HISTORY_SQL,
    "level_distribution": LEVEL_DISTRIBUTION_SQL,
    "score_stats": SCORE_STATS_SQL,
    "monthly_level_counts": MONTHLY_LEVEL_COUNTS_SQL,
    "monthly_kpis": MONTHLY_KPIS_SQL,
    "quarterly_risk": QUARTERLY_RISK_SQL,
    "score_histogram": SCORE_HISTOGRAM_SQL,
    "level_transitions": LEVEL_TRANSITIONS_SQL,
    "status_card": STATUS_CARD_SQL,
    "risk_by_generation": RISK_BY_GENERATION_SQL,
    "gender_mix": GENDER_MIX_SQL,
    "gender_age_matrix": GENDER_AGE_MATRIX_SQL,
    "risk_by_age_band": RISK_BY_AGE_BAND_SQL,
    "level_names": LEVEL_NAMES_SQL,
    "recommended_action": RECOMMENDED_ACTION_SQL,
    "situation_text": SITUATION_TEXT_SQL,
    "load_inputs": LOAD_INPUTS_SQL,
    "data_quality_profile": DATA_QUALITY_PROFILE_SQL,
    "late_delivery_profile": LATE_DELIVERY_PROFILE_SQL,
    "quarantine_report": QUARANTINE_REPORT_SQL,
    "decode_buckets": DECODE_BUCKETS_SQL,
    "attach_analysis": ATTACH_ANALYSIS_SQL,
    "ordered_split": ORDERED_SPLIT_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "encode_categories": ENCODE_CATEGORIES_SQL,
}
