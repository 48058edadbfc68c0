"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    Context tables (neighbourhood x quarter) are small in practice but nothing
    bounds them by construction, so the count is the proof.  Above the limit the
    join falls back to a shuffle join chosen by the optimizer.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
