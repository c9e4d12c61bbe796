"""Predefined queries that run each corpus operator on a full table in a data directory and summarise the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.columns import text_or_empty
from tidewatch.llm.licenses import scan_licenses
from tidewatch.llm.main_text import extract_main_text
from tidewatch.llm.mixing import resample_documents
from tidewatch.llm.pieces import sample_pieces
from tidewatch.llm.quality import evaluate_quality
from tidewatch.llm.repeats import find_repeats
from tidewatch.llm.sharding import assign_shards
from tidewatch.llm.simhash import find_near_duplicate_components
from tidewatch.llm.token_counts import count_tokens
from tidewatch.llm.top_k import quantize_vector, top_k_inner_products
from tidewatch.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    resolve_vocabulary_path,
)
from tidewatch.operators.rows import alias_columns

CONTEXT_TOKENS = 512


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after per-source boilerplate removal."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return evaluate_quality(docs, host="source").drop("text", "source", "clean_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(_read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 size-balanced shards and add a checksum of its text.

    Shards are assigned by size rather than by key, so `grown_shard` (the shard after scaling to 17) is always null.
    """
    text_bytes = text_or_empty().cast("binary")
    summary_columns = alias_columns(
        size=F.length(text_bytes).cast("long") + 1,
        text_crc32=F.crc32(text_bytes),
        law=F.lit("bytes"),
    )
    sharded_df = assign_shards(
        _read_table(spark, data_dir, "documents").select(
            "doc_id", "text", *summary_columns
        ),
        n_shards=16,
    )
    return sharded_df.drop("text").withColumn("grown_shard", F.lit(None).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    return resample_documents(_read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    components = find_near_duplicate_components(
        _read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check that it decodes to the original text."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sample_pieces(docs, resolve_vocabulary_path(SENTENCEPIECE_FILE)).drop("text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen substrings of 100 or more bytes, and hash the remainder."""
    repeats_df = find_repeats(_read_table(spark, data_dir, "documents"), min_bytes=100)
    summary_columns = alias_columns(
        n_bytes=F.octet_length(text_or_empty()).cast("long"),
        n_removed=F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        n_spans=F.size("spans").cast("long"),
        kept_sha256=F.sha2("kept_bytes", 256),
    )
    return repeats_df.select("doc_id", *summary_columns)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes. The base metrics cover fixed-phrase matches only."""
    summary_columns = alias_columns(
        n_base=F.size("places").cast("long"),
        first_word=F.array_min("places.word"),
        last_word=F.array_max("places.word"),
        base_labels=F.array_join(F.sort_array(F.array_distinct("places.label")), ","),
        labels=F.array_join("labels", ","),
    )
    return scan_licenses(_read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", *summary_columns, "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by quantized inner product for each id divisible by 50."""
    vectors = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector(F.col("embedding")).alias("vector")
    )
    return top_k_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    text_columns = alias_columns(
        text=F.col("text"), n_bytes=F.octet_length(text_or_empty()).cast("long")
    )
    counts_df = count_tokens(
        _read_table(spark, data_dir, "documents").select("doc_id", *text_columns),
        resolve_vocabulary_path(BYTE_BPE_FILE),
    )
    return counts_df.drop("text").withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
