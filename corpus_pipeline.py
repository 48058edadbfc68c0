"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. docs is what the stage before has kept, in the columns of
the table documents; the last stage returns pieces of token sequences. Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchwatch.llm import line_quality, near_duplicates, packing, quality_rules, repeated_bytes
from merchwatch.llm.stored import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier of lines, learnt from the table labels, finds good."""
    field = line_quality.fit_line_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return line_quality.score_quality(docs, field, docs.columns).where("score >= 0.5").select(*docs.columns)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return quality_rules.apply_quality_rules(docs, docs.columns).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what an earlier document also says, byte for byte, over at least 50 bytes."""
    cut = repeated_bytes.remove_repeated_bytes(docs, [c for c in docs.columns if c != "text"], whole_characters=True)
    cut = cut.withColumn("text", F.col("kept_text")).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("near-duplicate removal", drop_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the table documents, each on what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
