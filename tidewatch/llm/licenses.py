"""License detection by exact phrase matching and by template containment in text blocks.

Words are runs of ASCII letters (lowercased), digits and non-ASCII characters. Text is split into blocks at blank
lines and after lines that end a sentence, so a line-wrapped notice stays in one block. A block's tokens are its
word bigrams, because unigrams would match "MIT" in any German paragraph.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidewatch.llm.columns import text_or_empty
from tidewatch.llm.containment_join import containment_join
from tidewatch.llm.license_templates import LICENSE_PHRASES, TEMPLATES, Template
from tidewatch.llm.workers import distribute_package
from tidewatch.operators.rows import alias_columns
from tidewatch.session import materialize

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_BLOCK_END_PATTERN = re.compile(
    rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[^\w\x80-\xff\n]*\n))"
)

_PHRASE_MATCH_TYPE = pa.struct({"word": pa.int64(), "label": pa.string()})
_BLOCK_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "tokens": pa.list_(pa.int32())}
)
_PARSED_TEXT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "places": pa.list_(_PHRASE_MATCH_TYPE),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan the full `text` of each row for licenses. Return `doc_id`, `n_words` and:

    - `places`: the zero-based starting `word` index and the `label` of each phrase match
    - `notices`: the `start` and `end` byte offsets, `label` and `containment` of each block that contains at
      least a `threshold` fraction of a template's tokens
    - `labels`: the sorted, distinct labels from `places` and `notices`
    - `score`: the highest containment among the notices, or zero if there are none

    Null text is treated as empty. Rows are scanned independently, even if their ids are null or duplicated.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    distribute_package(docs.sparkSession)
    parser = _LicenseTextParser(templates, phrases)

    @F.arrow_udf(from_arrow_type(_PARSED_TEXT_TYPE))
    def parse_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [parser.read(text.as_py()) for text in texts], _PARSED_TEXT_TYPE
        )

    parsed_df = docs.select(
        "doc_id", parse_texts(text_or_empty().cast("binary")).alias("reading")
    )
    parsed_df = materialize(
        parsed_df.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "reading.*"
        )
    )
    blocks_df = parsed_df.select("row", F.inline("blocks"))
    matches_df = containment_join(
        blocks_df, [parser.tokens(template.text) for template in templates], threshold
    )

    required_tokens = F.array(
        *(
            F.lit(sorted(parser.tokens(template.required))).cast("array<int>")
            for template in templates
        )
    )
    label = F.lit([template.label for template in templates])[F.col("template")]
    valid_matches_df = matches_df.where(
        F.size(F.array_except(required_tokens[F.col("template")], "shared")) == 0
    )
    notice = F.struct("start", "end", label.alias("label"), "containment")
    joined_df = parsed_df.join(
        valid_matches_df.groupBy("row").agg(
            F.sort_array(F.collect_set(notice)).alias("notices")
        ),
        "row",
        "left",
    )
    return joined_df.select(
        "doc_id",
        "n_words",
        "places",
        *_build_result_columns(F.coalesce("notices", F.array())),
    )


def _build_result_columns(notices: Column) -> list[Column]:
    return alias_columns(
        notices=notices,
        labels=F.sort_array(F.array_union(F.col("places.label"), notices["label"])),
        score=F.zeroifnull(F.array_max(notices["containment"])),
    )


class _LicenseTextParser:
    """Parses text into phrase matches and tokenized blocks. Keeps only template tokens, as no others can match."""

    def __init__(self, templates: Sequence[Template], phrases: Mapping[str, str]):
        bigrams = {
            bigram
            for template in templates
            for bigram in pairwise(_tokenize(template.text.encode()))
        }
        self._numbers = {
            bigram: token_id for token_id, bigram in enumerate(sorted(bigrams))
        }
        self._phrases = [
            (_join_and_pad_words(_tokenize(phrase.encode())), label)
            for phrase, label in phrases.items()
        ]

    def tokens(self, text: str) -> set[int]:
        return set(self._known_pairs(_tokenize(text.encode())))

    def read(self, text: bytes) -> dict:
        block_texts = _BLOCK_END_PATTERN.split(text)
        block_words = list(map(_tokenize, block_texts))
        blocks, start = [], 0
        for block_text, tokens in zip(block_texts, map(self._known_pairs, block_words)):
            if tokens:
                blocks.append((start, start + len(block_text), tokens))
            start += len(block_text) + 1
        phrase_matches = sorted(
            self._places(_join_and_pad_words(list(chain.from_iterable(block_words))))
        )
        return {
            "n_words": sum(map(len, block_words)),
            "places": phrase_matches,
            "blocks": blocks,
        }

    def _known_pairs(self, words: list[bytes]) -> list[int]:
        return [
            self._numbers[bigram] for bigram in self._numbers.keys() & pairwise(words)
        ]

    def _places(self, padded_text: bytes) -> Iterator[tuple[int, str]]:
        for phrase, label in self._phrases:
            word_index = 0
            prev_offset = 0
            match_offset = padded_text.find(phrase)
            while match_offset >= 0:
                word_index += padded_text.count(b" ", prev_offset, match_offset)
                yield word_index, label
                prev_offset = match_offset
                match_offset = padded_text.find(phrase, match_offset + 1)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_and_pad_words(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)
