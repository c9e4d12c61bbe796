from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    assert_sentinel_columns_preserved,
    add_sentinel_columns,
    documents,
    make_document_rows,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
    read_parquet_rows,
)
from tests.support import rows_of
from tidewatch.llm import queries
from tidewatch.llm.quality import QualityRules, filter_documents, evaluate_quality

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)


def words_of(text: str) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text)


def evaluate_quality_brute_force(
    rows: list[tuple], rules: QualityRules = QualityRules()
) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return re.sub("[0-9]+", "0", " ".join(words_of(line)).lower())

    texts_by_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        for line in filter(words_of, (text or "").split("\n")):
            texts_by_line[host, normalize_line(line)].add(text)
            texts_by_host[host].add(text)
    results = []
    for doc_id, text, host in rows:
        words, lines = words_of(text or ""), (text or "").split("\n")
        nonblank_lines = list(filter(words_of, lines))
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        n_repeat_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        )
        base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
        max_doc_frequency = max(
            rules.max_line_documents, rules.max_line_share * len(texts_by_host[host])
        )
        clean_text = "\n".join(
            line
            for line in lines
            if len(texts_by_line[host, normalize_line(line)]) <= max_doc_frequency
        )
        n_clean_words = len(words_of(clean_text))
        kept = (
            not base_failed and n_clean_words >= 20 and 5 * n_clean_words >= len(words)
        )
        counts = (
            len(words),
            len("".join(words)),
            len(re.findall("[#*$%&|<>]", text or "")),
        )
        results.append(
            (
                doc_id,
                *counts,
                len(nonblank_lines) - len(set(nonblank_lines)),
                n_repeat_words,
                base_failed,
                kept,
                text and clean_text,
            )
        )
    return results


def test_quality_query_matches_brute_force(spark, data_dir):
    expected = evaluate_quality_brute_force(read_parquet_rows(data_dir))
    actual = queries.quality_verdicts(spark, data_dir).collect()
    assert sorted(row[: len(METRIC_COLUMNS)] for row in actual) == sorted(
        row[:-1] for row in expected
    )
    assert (
        any(row.n_common_lines for row in actual)
        and 0.7 < sum(row.kept for row in actual) / len(actual) < 1
    )


def test_handles_edge_cases_repetitive_texts_and_column_name_collisions(spark):
    rng = random.Random(1)
    repetitive_texts = [
        " ".join(rng.choices(["a", "b", "c\n"], k=length))
        for length in range(0, 300, 7)
    ]
    rows = make_edge_case_rows() + make_document_rows(
        [*repetitive_texts, "w " * 8, "w " * 9], source="r"
    )
    actual = evaluate_quality(
        add_sentinel_columns(documents(spark, rows), "KEPT", "n_words")
    ).collect()
    assert Counter(
        tuple(row[name] for name in (*METRIC_COLUMNS, "clean_text")) for row in actual
    ) == Counter(evaluate_quality_brute_force(rows))
    assert_sentinel_columns_preserved(actual)


def test_removes_boilerplate_per_host_and_drops_documents_left_too_short(spark):
    footer = generate_text(0, 25)
    rows = [
        (n, f"{generate_text(n, 30)}\n{footer.upper()}  page {n}", None)
        for n in range(1, 7)
    ]
    rows += [
        (7, f"Too little.\n{footer} page 0", None),
        (8, f"{generate_text(8, 30)}\n{footer} page 8", "elsewhere"),
    ]
    actual = filter_documents(
        add_sentinel_columns(documents(spark, rows), "kept", "clean_text")
    ).collect()
    assert {row.doc_id: row.text for row in actual} == {
        **{n: generate_text(n, 30) for n in range(1, 7)},
        8: rows[-1][1],
    }
    assert_sentinel_columns_preserved(actual, "kept", "clean_text")


def test_duplicate_documents_do_not_inflate_line_frequency(spark):
    assert (
        filter_documents(
            documents(spark, make_document_rows([generate_text(1, 30)] * 50))
        ).count()
        == 50
    )


@pytest.mark.parametrize(("share", "n_common"), [(0.29, 6), (0.3, 0)])
def test_common_lines_must_also_exceed_max_line_share(spark, share, n_common):
    rows = make_document_rows(
        generate_text(n, 30) + "\nshared" * (n < 6) for n in range(20)
    )
    quality_df = evaluate_quality(
        documents(spark, rows), rules=QualityRules(max_line_share=share)
    )
    assert (
        sum(n_lines for (n_lines,) in rows_of(quality_df, "n_common_lines")) == n_common
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark, small_data_dir, capsys):
    assert evaluate_quality(documents(spark, [])).collect() == []
    assert not re.search(
        "Python|Pandas|Arrow",
        get_query_plan(queries.quality_verdicts(spark, small_data_dir), capsys),
    )
