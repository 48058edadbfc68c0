"""Customer-mix expressions over the ten gender-by-age share columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AGE_BANDS = ("1020", "30", "40", "50", "60")
GENDERS = ("male", "female")
NO_DATA = "no data"

# Generations over both genders, youngest first (ties go to the younger).
GENERATIONS = (
    ("young_share", "2030", ("1020", "30")),
    ("middle_share", "4050", ("40", "50")),
    ("senior_share", "60+", ("60",)),
)


def share_col(gender: str, band: str) -> str:
    return f"{gender}_{band}"


def gender_total(gender: str) -> Column:
    """Sum of a gender's five shares, nulls skipped; 0 when all are null."""
    total = F.lit(0.0)
    for band in AGE_BANDS:
        total = total + F.coalesce(F.col(share_col(gender, band)), F.lit(0.0))
    return total


def generation_share(bands: tuple[str, ...]) -> Column:
    """Sum of both genders' shares in ``bands``; null if any of them is null."""
    total = None
    for band in bands:
        for gender in GENDERS:
            c = F.col(share_col(gender, band))
            total = c if total is None else total + c
    return total


def dominant_generation(young: str = "young_share", middle: str = "middle_share",
                        senior: str = "senior_share") -> Column:
    """``2030``, ``4050`` or ``60+`` for the largest generation share.

    Nulls count as 0, ties go to the younger generation, and all-zero gives null.
    """
    y = F.coalesce(F.col(young), F.lit(0.0))
    m = F.coalesce(F.col(middle), F.lit(0.0))
    s = F.coalesce(F.col(senior), F.lit(0.0))
    top = F.greatest(y, m, s)
    return (
        F.when((y == 0) & (m == 0) & (s == 0), F.lit(None).cast("string"))
        .when(y == top, F.lit("2030"))
        .when(m == top, F.lit("4050"))
        .otherwise(F.lit("60+"))
    )


def dominant_age_band(gender: str) -> Column:
    """Age band with the largest share of ``gender``; nulls as 0; ties to the
    younger band; ``no data`` when all shares are null or 0."""
    vals = [F.coalesce(F.col(share_col(gender, b)), F.lit(0.0)) for b in AGE_BANDS]
    top = F.greatest(*vals)
    all_zero = vals[0] == 0
    for v in vals[1:]:
        all_zero = all_zero & (v == 0)
    expr = F.when(all_zero, F.lit(NO_DATA))
    for band, v in zip(AGE_BANDS, vals):
        expr = expr.when(v == top, F.lit(band))
    return expr


def mix_entropy(cols: list[str] | None = None) -> Column:
    """Shannon entropy (bits) of the share mix.

    Nulls count as 0, ``p = x / (sum + 1e-10)`` and the result is
    ``-sum(p * log2(p + 1e-10))`` over ``p > 0``; an empty mix gives 0.
    Written out term by term so it stays inside generated code.
    """
    cols = cols or [share_col(g, b) for g in GENDERS for b in AGE_BANDS]
    xs = [F.coalesce(F.col(c), F.lit(0.0)) for c in cols]
    total = xs[0]
    for x in xs[1:]:
        total = total + x
    denom = total + F.lit(1e-10)
    entropy = F.lit(0.0)
    for x in xs:
        p = x / denom
        entropy = entropy - F.when(p > 0, p * F.log2(p + F.lit(1e-10))).otherwise(F.lit(0.0))
    return entropy
