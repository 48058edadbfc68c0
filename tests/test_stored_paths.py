"""Stored tables are found again by any path that Spark can read, and histogram edges belong to the bin they begin."""

from merchwatch.operators.reports import score_histogram
from merchwatch.sources.readers import read_if_there


def test_stored_table_is_found_by_a_uri(spark, scratch_dir):
    path = f"file://{scratch_dir}/log"
    assert read_if_there(spark, path) is None
    spark.range(3).write.parquet(path)
    assert read_if_there(spark, path).count() == 3


def test_score_on_an_edge_counts_in_the_bin_it_begins(spark):
    rows = score_histogram(spark.createDataFrame([(0,), (46,), (92,)], "score int")).collect()
    assert [r["bin"] for r in sorted(rows, key=lambda r: r["bin"]) if r["count"]] == [1, 16, 30]
