"""Connected components of links between integer ids, as joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwatch.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach; links has the columns a and b.

    Stars are merged in turns: every neighbour of an id is hung onto the smallest of them, first the larger neighbours,
    then the smaller ones, until each component is one star around its smallest id. That takes about the logarithm of
    the longest path. Each turn's links are written to shared storage; only their count and a checksum reach the driver.
    Returns id and component_id for every id in a link with another one. Links with a null end don't count.
    """
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a is not null and b is not null and a <> b").distinct()
    down, before = stored(down, "links"), None
    while True:
        seen = down.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == before:
            return down.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(down.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
        before = seen
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        down = stored(smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
