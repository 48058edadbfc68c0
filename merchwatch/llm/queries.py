"""Corpus jobs over the tables documents, embeddings, labels and benchmark: a few digest columns for each row."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchwatch.llm import (
    bpe_tree,
    context_mixing,
    line_quality,
    near_duplicates,
    packing,
    padded_bpe,
    quality_rules,
    ranked_search,
    repeated_bytes,
    shards,
    token_counts,
    vector_graph,
    whitening,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return quality_rules.apply_quality_rules(_documents(spark, data_dir))


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    coded = bpe_tree.encode_and_decode(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Exact token count of every document and whether it exceeds a budget."""
    counts = token_counts.count_tokens(_documents(spark, data_dir), _tokenizer("piece_bpe_32k.model"), limit)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fit_chars")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near equal size."""
    placed = shards.balanced_shards(_documents(spark, data_dir), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"), end_id=2, number=True)
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *packing.NUMBERS))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of two thirds of the ids; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = line_quality.score_quality(docs, line_quality.fit_line_field(docs, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, and which document of each group stays."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir))


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    cleaned = repeated_bytes.remove_repeated_bytes(_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a model that has learnt from six sevenths of the ids; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = _documents(spark, data_dir).withColumn("held_out", held_out)
    return context_mixing.score_texts(docs, ~F.col("held_out"), ["doc_id", "held_out"])


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal embeddings, and which vector of each group stays."""
    return vector_graph.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the text of each benchmark item best."""
    return ranked_search.search(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document in a byte-level vocabulary, and digests of its ids and of what they decode to."""
    coded = padded_bpe.encode_and_decode(_documents(spark, data_dir), _tokenizer("byte_bpe_multi_50k.tiktoken"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four directions in which the distinct ones vary most."""
    return whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
