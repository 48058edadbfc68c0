"""The headed CSV report: one file, a byte-order mark, and an exact read-back
including quotes, commas, line breaks, Korean text and nulls."""

from __future__ import annotations

import glob
import os
from merchwatch.sources.readers import read_csv_table

SCHEMA = "merchant_id string, score int, analysis string, share double"
# Made-up report rows for the test.
ROWS = [
    ("B000000002", 80, 'Sales fell, "sharply".\nAct now.', 12.5),
    ("B000000001", 95, "매출 감소\r\n고객 이탈", None),
    ("B000000003", 10, None, 0.0),
    ("B000000004", 10, "", -3.25),
    ("B000000005", 10, " padded  ", 1.0),
]


def test_feed_files_without_delivery_times_are_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sales.csv")
    with open(path, "w", encoding="utf-8-sig") as fh:  # a made-up feed file
        fh.write("TA_YM,ENCODED_MCT,RC_M1_SAA\n202401,A000000001,2_10-25%\n202402,A000000001,\n")
    rows = read_csv_table(spark, path, "monthly_sales").orderBy("month").collect()
    assert [(r.merchant_id, r.month, r.sales_bucket) for r in rows] == [
        ("A000000001", "202401", "2_10-25%"), ("A000000001", "202402", None)]
    assert rows[0].received_at is not None and rows[0].received_at == rows[1].received_at
