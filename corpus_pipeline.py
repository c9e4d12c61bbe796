"""Training corpus pipeline: quality filtering, near-duplicate and substring deduplication, mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output of the
previous stage. All stages except the last preserve their input columns, so extra columns of any name pass through.
Stages accept nulls in any column and duplicate rows. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.frames import releasing_shuffles
from tidewatch.llm.mixing import mix_sources
from tidewatch.llm.pieces import sample_pieces
from tidewatch.llm.quality import filter_documents
from tidewatch.llm.repeats import remove_repeats
from tidewatch.llm.simhash import drop_near_duplicates
from tidewatch.llm.vocabularies import SENTENCEPIECE_FILE, resolve_vocabulary_path
from tidewatch.session import IterationTable, create_session_builder, temporary_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are null, short, repetitive or lose too much text."""
    return _refresh_char_count(filter_documents(docs, host="source"))


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. Null texts and texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of substrings of 100 or more bytes. Drop emptied documents; null texts stay null."""
    return _refresh_char_count(remove_repeats(docs, min_bytes=100))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Copies keep their ID."""
    return mix_sources(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled SentencePiece IDs, seeded by `doc_id`, and add a round-trip check."""
    return sample_pieces(docs, resolve_vocabulary_path(SENTENCEPIECE_FILE)).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage reads the previous stage's Parquet output.

    Once a stage's output is written, its temporary tables and intermediate input are deleted, so the shared
    directory does not accumulate one copy of the corpus per stage.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *preprocessing_stages, (_, final_stage) = STAGES
    corpus = IterationTable()
    for _, stage in preprocessing_stages:
        with temporary_tables():
            output_df = stage(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                docs = corpus.replace(output_df)
    return final_stage(spark, docs, sf_dir)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into training pieces."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(
        create_session_builder("corpus pipeline").getOrCreate(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
