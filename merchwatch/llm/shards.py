"""Contiguous shards of near equal byte size, with DataFrame operations only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchwatch.llm.stored import stored


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", row_bytes: int = 8) -> DataFrame:
    """Cut a table, in the order of its ids, into shards of near equal size.

    A row's size is its text's UTF-8 bytes plus row_bytes. Rows are dealt out by ranges of id, so one partition holds
    neighbours. Sums per partition give the place where each partition begins among all bytes, and a running sum inside
    it gives the place of each row. The row goes to the shard in whose equal part of all bytes its middle lies. Only
    one sum per partition is gathered, and only the id, size and checksum of a row are moved.

    Returns id_col, size, text_crc32, shard (from 0) and slot (the row's place in its shard, from 0 without gaps).
    Null texts have no bytes. Null ids come first; rows of equal id are told apart by their texts' checksums, and equal
    rows are interchangeable. An empty table gives an empty result. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(  # fixes which rows each partition holds
        docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"), F.crc32(text).alias("crc"))
        .repartitionByRange("id", "crc")
        .withColumn("part", F.spark_partition_id())
    )
    parts = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    begins = parts.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(whole).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("id", "crc", "size")
    placed = (
        rows.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("row", F.row_number().over(inside))
        .join(F.broadcast(begins), "part")  # one row per partition
        .withColumn("middle", F.col("bytes_before") + F.col("end") - F.col("size") / 2)
        .withColumn("shard", F.least(F.floor(F.col("middle") * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int"))
        .withColumn("row", F.col("rows_before") + F.col("row"))
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row per shard
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("row") - F.col("first")).alias("slot")
    )
