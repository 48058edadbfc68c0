"""Alert levels: score bands and display attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchwatch.functions.values import round9

# Alert levels with their Korean display name, colour and icon:
# 0 safe, 1 caution, 2 warning, 3 danger.
LEVELS = (
    (0, "안전", "green", "🟢"),
    (1, "주의", "yellow", "🟡"),
    (2, "경고", "orange", "🟠"),
    (3, "위험", "red", "🔴"),
)

# Upper score cut of levels 0, 1 and 2 (a score at a cut belongs to the next level).
LEVEL_CUTS = (25, 50, 75)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_to_level(c: Column | str, cuts: tuple[float, ...] = LEVEL_CUTS) -> Column:
    """``< cuts[0]`` -> 0, ``< cuts[1]`` -> 1, ... else ``len(cuts)``; null stays null."""
    x = round9(_col(c))
    expr = F.when(x.isNull(), F.lit(None).cast("int"))
    for i, cut in enumerate(cuts):
        expr = expr.when(x < F.lit(cut), F.lit(i))
    return expr.otherwise(F.lit(len(cuts)))


def _lookup(c: Column | str, pos: int) -> Column:
    pairs = []
    for row in LEVELS:
        pairs += [F.lit(row[0]), F.lit(row[pos])]
    return F.element_at(F.create_map(*pairs), _col(c))


def level_name(c: Column | str) -> Column:
    return _lookup(c, 1)


def level_colour(c: Column | str) -> Column:
    return _lookup(c, 2)


def level_icon(c: Column | str) -> Column:
    return _lookup(c, 3)
