from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    add_sentinel_columns,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import make_df, rows_of
from tidewatch.llm import queries
from tidewatch.llm.containment_join import containment_join
from tidewatch.llm.license_templates import LICENSE_PHRASES
from tidewatch.llm.licenses import scan_licenses

# The MIT license notice, deliberately altered and formatted as a code comment.
EDITED_NOTICE = """# Permission is hereby granted, free of charge, to any human obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction."""


def find_phrases_brute_force(text: str | None) -> tuple[int, tuple]:
    """Return the word count and a (word offset, label) pair for each license phrase match."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = [(phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    return len(words), tuple(matches)


@pytest.mark.parametrize("tenths", [3, 7, 10])
def test_containment_join_matches_brute_force(spark, tenths):
    rng = random.Random(tenths)
    templates = [set(rng.sample(range(30), size)) for size in (1, 2, 3, 5, 10, 10, 20)]
    token_sets = [
        set(
            rng.choices(
                range(34), [1 / (n + 3) for n in range(34)], k=rng.randrange(90)
            )
        )
        for _ in range(300)
    ]
    df = make_df(
        spark,
        [*enumerate(map(list, token_sets)), (-1, None)],
        "id INT, tokens ARRAY<INT>",
    )
    expected = [
        (row_id, template_index, len(tokens & template) / len(template))
        for row_id, tokens in enumerate(token_sets)
        for template_index, template in enumerate(templates)
        if 10 * len(tokens & template) >= tenths * len(template)
    ]
    joined = containment_join(
        add_sentinel_columns(df, "template", "_ranks"), templates, tenths / 10
    )
    assert rows_of(joined, "id", "template", "containment") == expected


def test_query_counts_phrases_and_adds_labels(spark, data_dir):
    texts = {doc_id: text for doc_id, text, _ in read_parquet_rows(data_dir)}
    actual = queries.license_labels(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        n_words, matches = find_phrases_brute_force(texts[row.doc_id])
        offsets = [offset for offset, _ in matches] or [None]
        labels = {label for _, label in matches}
        assert row[1:6] == (
            n_words,
            len(matches),
            offsets[0],
            offsets[-1],
            ",".join(sorted(labels)),
        )
        extra_phrases = {
            "gpl": "GNU General Public License",
            "all-rights-reserved": "All rights reserved",
        }
        labels |= {
            label
            for label in extra_phrases
            if extra_phrases[label] in texts[row.doc_id]
        }
        assert labels <= set(row.labels.split(","))
        assert 0.8 <= row.score <= 1 if row.labels else row.score == 0
    assert (
        0
        < sum(bool(row.base_labels) for row in actual)
        < sum(bool(row.labels) for row in actual)
        < len(actual) / 10
    )


def test_detects_notices_without_false_positives(spark):
    expected_labels = {
        f"{generate_text(1, 30)}.\n{EDITED_NOTICE}\n{generate_text(2, 30)}": ["mit"],
        "Under the\n\nMIT license": ["mit"],
        "Licensed under CC BY-NC 4.0.\nParts: CC BY 4.0.": ["cc-by", "cc-by-nc"],
        "See the GNU Lesser General Public License.": ["lgpl"],
        "Er kam mit; released under the driving license.": [],
        "Permission is hereby granted to leave.": [],
    }
    actual = sorted(
        scan_licenses(documents(spark, make_document_rows(expected_labels))).collect()
    )
    assert [row.labels for row in actual] == list(expected_labels.values())
    [notice] = actual[0].notices
    assert (
        next(iter(expected_labels)).encode()[notice.start : notice.end].decode()
        == EDITED_NOTICE
    )
    assert 0.8 < actual[0].score < 1


def test_handles_edge_cases_and_column_name_collisions(spark):
    variants = [
        "cc by nc cc_by-NC",
        "écc by nc",
        "cc by nc2",
        "apache license version 2",
        "APACHE LİCENSE VERSION 2",
    ]
    rows = make_edge_case_rows() + [
        (None, text, None)
        for text in (*variants, *variants, generate_text(1, 30_000) + " cc by nc")
    ]
    actual = scan_licenses(
        add_sentinel_columns(documents(spark, rows), "labels", "row", "reading")
    ).collect()
    summaries = Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.places))) for row in actual
    )
    assert summaries == Counter(
        (doc_id, *find_phrases_brute_force(text)) for doc_id, text, _ in rows
    )


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
