"""Prefix-free parsing and suffix sorting (Boucher et al., 2019) on the arrays of a single task.

A text window is a trigger if its minimum rolling hash is at its first or last position. This depends only on the
window's bytes and, unlike the usual modulo test, bounds the gap between triggers. A phrase runs from one trigger
to the end of the next, and the distinct phrases form the dictionary.

Every corpus suffix starts with a phrase suffix, and those phrase suffixes are prefix-free. The dictionary's suffix
array therefore sorts the corpus suffixes up to ties, which the parse's suffix array breaks using the text after
the phrase. Both only need to be sorted to a depth of the minimum duplicate length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidewatch.llm.workers import splitmix64_finalize

_NGRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Phrases(NamedTuple):
    """Phrase occurrences. The suffixes of each start between 0 and `lead` bytes before its closing trigger."""

    text: np.ndarray
    trigger_at: np.ndarray
    lead: np.ndarray
    trigger_hash: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser that guarantees a complete trigger in every `depth`-byte span of text."""

    depth: int

    def __post_init__(self) -> None:
        if self.depth <= _NGRAM_BYTES:
            raise ValueError(
                f"repeats must be longer than {_NGRAM_BYTES} bytes, got {self.depth}"
            )

    @property
    def stride(self) -> int:
        """The maximum distance between consecutive triggers."""
        return (self.depth + 1 - _NGRAM_BYTES) // 2

    @property
    def trigger_bytes(self) -> int:
        return self.stride + _NGRAM_BYTES

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Parse concatenated texts, keeping phrases that start at least `depth` bytes before the end of their text."""
        if len(data) < self.depth:
            return Phrases(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))
        ngrams = np.ndarray(len(data) - _NGRAM_BYTES + 1, "<u8", data, strides=(1,))
        hashes = ((ngrams * _HASH_MULTIPLIER) >> 32).astype(np.uint32)
        window_min = _sliding_minimum(hashes, self.stride + 1)
        trigger_pos = np.flatnonzero(
            (window_min == hashes[: len(window_min)])
            | (window_min == hashes[self.stride :])
        )

        text_index = np.searchsorted(offsets, trigger_pos, "right") - 1
        starts = np.maximum(
            np.concatenate([[0], trigger_pos[:-1] + 1]), offsets[text_index]
        )
        in_bounds = starts + self.depth <= offsets[text_index + 1]
        text_index = text_index[in_bounds]
        trigger_pos = trigger_pos[in_bounds]
        starts = starts[in_bounds]
        trigger_hash = splitmix64_finalize(ngrams[trigger_pos + self.stride])
        for offset in range(0, self.stride, _NGRAM_BYTES):
            trigger_hash = splitmix64_finalize(
                trigger_hash ^ ngrams[trigger_pos + offset]
            )
        return Phrases(
            text_index,
            trigger_pos - offsets[text_index],
            trigger_pos - starts,
            trigger_hash,
        )

    def sort_out_suffixes(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        lead: np.ndarray,
        position: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the suffixes whose first `depth` bytes duplicate an earlier suffix, and those that do not.

        Each occurrence consists of its text, from `lead` bytes before its trigger to `depth` bytes into its last
        suffix, and a `position` that orders the triggers in the corpus. Both masks have one row per occurrence
        and one column per byte distance before the trigger.
        """
        # One row per occurrence, aligned on the trigger. Bytes outside the occurrence never affect the result.
        padded = np.pad(data, (self.stride, self.depth))
        rows = sliding_window_view(padded, self.stride + self.depth)[
            offsets[:-1] + lead
        ]
        min_lead = lead + self.depth - np.diff(offsets)
        parse_order, lcp = _build_suffix_array(rows[:, self.stride :])
        in_phrase = (
            np.arange(self.stride + self.trigger_bytes) >= (self.stride - lead)[:, None]
        )
        dictionary, phrase_ids = _deduplicate_rows(
            rows[:, : self.stride + self.trigger_bytes] * in_phrase
        )
        phrase_ids, lead, min_lead, position = (
            column[parse_order] for column in (phrase_ids, lead, min_lead, position)
        )

        is_duplicate, is_first = np.zeros((2, len(rows), self.stride), bool)
        for distance, suffix_rank in enumerate(
            self._dictionary_suffix_ranks(dictionary)
        ):
            active = np.flatnonzero((min_lead <= distance) & (distance <= lead))
            corpus_order = active[
                np.argsort(suffix_rank[phrase_ids[active]], kind="stable")
            ]
            is_new_suffix = (
                np.diff(suffix_rank[phrase_ids[corpus_order]], prepend=-1) != 0
            )
            is_new_continuation = (
                np.diff(
                    np.cumsum(lcp < self.depth - distance)[corpus_order], prepend=-1
                )
                != 0
            )
            is_run_start = is_new_suffix | is_new_continuation
            min_position = np.minimum.reduceat(
                position[corpus_order], np.flatnonzero(is_run_start)
            )
            is_later = (
                position[corpus_order] > min_position[np.cumsum(is_run_start) - 1]
            )
            is_duplicate[parse_order[corpus_order[is_later]], distance] = True
            is_first[parse_order[corpus_order[~is_later]], distance] = True
        return is_duplicate, is_first

    def _dictionary_suffix_ranks(self, dictionary: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the dictionary's inverse suffix array for each suffix length, starting from the trigger length.

        Suffixes of different lengths never tie, and each length's order is induced from the previous one.
        """
        _, rank = _deduplicate_rows(dictionary[:, self.stride :])
        for column in range(self.stride - 1, -1, -1):
            yield rank.astype(np.min_scalar_type(len(dictionary)))
            _, rank = np.unique(
                dictionary[:, column].astype(np.int64) * len(dictionary) + rank,
                return_inverse=True,
            )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _build_suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of the parse and its longest common prefix (LCP) array, in bytes.

    Phrases are prefix-free, so comparing phrase sequences is equivalent to comparing their bytes.
    """
    order = np.argsort(_to_byte_strings(suffixes))
    mismatch = suffixes[order[1:]] != suffixes[order[:-1]]
    return order, np.concatenate(
        [
            [0],
            np.where(mismatch.any(axis=1), mismatch.argmax(axis=1), suffixes.shape[1]),
        ]
    )


def _deduplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct byte rows and each input row's index into them."""
    _, first_indices, inverse = np.unique(
        _to_byte_strings(rows), return_index=True, return_inverse=True
    )
    return rows[first_indices], inverse


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
