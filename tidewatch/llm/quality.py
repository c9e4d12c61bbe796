"""Document quality filtering based on per-text metrics and per-host boilerplate line detection.

Uses only built-in Spark functions. Line counting shuffles hashes rather than texts, and every count is
partially aggregated on the map side, so neither a large host nor a very frequent line causes skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import (
    WORD_PATTERN,
    digest,
    bind_once,
    composite_key,
    make_struct,
    text_or_empty,
    split_words,
)
from tidewatch.llm.frames import join_as_struct, compute_once
from tidewatch.operators.joins import lookup
from tidewatch.operators.rows import alias_columns, unique_column_name
from tidewatch.session import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing lines and rejecting documents.

    A text fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent`
    percent of its words are covered by repeated n-grams of `repeat_window` words. A line is removed if it occurs
    in more than `max_line_documents` documents of its host and in more than `max_line_share` of that host's
    documents. A document is depleted if line removal leaves fewer than `min_words` words, or less than
    `min_left_percent` percent of its original words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.001
    min_left_percent: int = 20


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and rule results to every row, replacing existing columns with the same names.

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` describe the original text.
    - `base_failed` and `depleted` are the rejection flags, and `kept` is true if neither is set.
    - `clean_text` is the text with boilerplate lines removed.
    - `n_common_lines` and `n_common_words` count the removed lines and their words.

    Line comparison ignores case, whitespace and numeric values. Identical texts within a host count as one
    document, so duplicates get the same result and are left for deduplication to resolve. Rows with a null
    host are grouped as one host. A null text has zero words and a null `clean_text`.
    Texts are never truncated, `doc_id` is not used, and empty input produces empty output.
    """
    annotated_df, quality_columns = _verdict(docs, host, rules)
    return annotated_df.withColumns(quality_columns).drop(
        *annotated_df.columns[len(docs.columns) :]
    )


def filter_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with `text` cleaned and all other columns unchanged."""
    annotated_df, quality_columns = _verdict(docs, host, rules)
    filtered_df = annotated_df.filter(quality_columns["kept"]).withColumn(
        "text", quality_columns["clean_text"]
    )
    return filtered_df.drop(*annotated_df.columns[len(docs.columns) :])


def _verdict(
    docs: DataFrame, host: str, rules: QualityRules
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `docs` with temporary columns appended, and the quality column expressions that use them.

    The expressions are returned separately so that texts are shuffled only if `clean_text` is selected.
    """
    join_key = composite_key(digest(text_or_empty()), F.col(host))
    metrics_col = unique_column_name("own", docs)
    common_lines_col = unique_column_name("common", docs)
    metrics_df = compute_once(
        docs, metrics_col, _compute_text_metrics(text_or_empty(), rules.repeat_window)
    )
    annotated_df = join_as_struct(
        metrics_df,
        join_key,
        _find_common_lines(docs, join_key, host, rules),
        common_lines_col,
    )

    metrics = F.col(metrics_col)
    common_lines = F.col(common_lines_col)
    n_words = metrics["n_words"]
    n_common_words = F.zeroifnull(common_lines["n_words"])
    n_remaining = n_words - n_common_words
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    depleted = (n_common_words > 0) & (
        (n_remaining < rules.min_words)
        | (100 * n_remaining < rules.min_left_percent * n_words)
    )
    return annotated_df, {
        **{
            metric: metrics[metric]
            for metric in metrics_df.schema[metrics_col].dataType.names
        },
        "base_failed": base_failed,
        "kept": ~base_failed & ~depleted,
        "depleted": depleted,
        "n_common_lines": F.zeroifnull(F.array_size(common_lines["line_numbers"])).cast(
            "long"
        ),
        "n_common_words": n_common_words,
        "clean_text": F.when(common_lines.isNull(), F.col("text")).otherwise(
            _remove_lines(common_lines["line_numbers"])
        ),
    }


def _find_common_lines(
    docs: DataFrame, key: Column, host: str, rules: QualityRules
) -> DataFrame:
    """Return the `line_numbers` and total `n_words` of the boilerplate lines for each `key` that has any."""
    lines = materialize(_explode_and_hash_lines(docs, key, host))
    host_sizes = lines.groupBy("host").agg(F.count_distinct("key").alias("host_size"))
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("key").alias("n_documents")
    )
    line_counts = lookup(
        line_counts.filter(F.col("n_documents") > rules.max_line_documents),
        host_sizes,
        ["host"],
    )
    common_lines = line_counts.filter(
        F.col("n_documents") > rules.max_line_share * F.col("host_size")
    ).select("host", "line")
    matched_lines = (
        lookup(lines, materialize(common_lines), ["host", "line"])
        .select("key", "line_number", "n_words")
        .distinct()
    )
    return matched_lines.groupBy("key").agg(
        *alias_columns(
            line_numbers=F.collect_list("line_number"), n_words=F.sum("n_words")
        )
    )


def _explode_and_hash_lines(docs: DataFrame, key: Column, host: str) -> DataFrame:
    """Return one row per non-blank line, with hashes of its `host` and its normalised `line`."""
    texts = docs.select(
        *alias_columns(key=key, host=F.xxhash64(host), text=text_or_empty())
    )
    lines = texts.select(
        "key", "host", F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    lines = compute_once(lines, "words", split_words(F.col("line"))).filter(
        F.size("words") > 0
    )
    normalised = F.regexp_replace(F.lower(F.array_join("words", " ")), "[0-9]+", "0")
    return lines.select(
        "key",
        "host",
        "line_number",
        *alias_columns(line=F.xxhash64(normalised), n_words=F.size("words")),
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return bind_once(F.split(text_or_empty(), "\n"), join_remaining_lines)


def _compute_text_metrics(text: Column, ngram_size: int) -> Column:
    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
                _count_duplicates,
            ),
            "n_repeat_words": F.when(
                F.size(words) > ngram_size, _count_repeated_words(words, ngram_size)
            ).otherwise(0),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    return bind_once(split_words(text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ",
            words[start],
            *(words[start + offset] for offset in range(1, ngram_size)),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, index - 1)["window"],
                F.get(sorted_ngrams, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, index: F.least(
                F.lit(ngram_size), F.get(starts, index + 1) - start
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)
    sorted_ngrams = F.sort_array(
        F.transform(
            starts, lambda start: make_struct(window=get_ngram(start), start=start)
        )
    )
    # Most texts have no duplicate n-gram hashes, so build and sort the n-gram strings only for those that do.
    has_duplicate_hashes = (
        bind_once(_hash_ngrams(words, ngram_size), _count_duplicates) > 0
    )
    return F.when(
        has_duplicate_hashes,
        bind_once(bind_once(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _hash_ngrams(words: Column, ngram_size: int) -> Column:
    """Hash each word n-gram by recursively combining the hashes of its two (possibly overlapping) halves."""
    if ngram_size == 1:
        return F.transform(words, lambda word: F.xxhash64(word))

    def combine_hashes(half_hashes: Column) -> Column:
        size = F.size(half_hashes) - ngram_size // 2
        return F.zip_with(
            F.slice(half_hashes, 1, size),
            F.slice(half_hashes, -size, size),
            lambda a, b: F.xxhash64(a, b),
        )

    return bind_once(_hash_ngrams(words, ngram_size - ngram_size // 2), combine_hashes)
