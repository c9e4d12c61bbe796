"""Forward filtering and backward sampling over the pieces of a SentencePiece model (Kudo, ACL 2018).

The lattice has a node after every byte and an edge for every piece that ends there. Text is split between any
two bytes that are never adjacent in a piece, since no piece can span them. The resulting chunks, mostly words,
can be sampled independently. The forward pass runs once per distinct chunk in a batch and the backward pass once
per occurrence. Both are vectorized across chunks.
"""

from __future__ import annotations

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tidewatch.llm.workers import (
    build_binary_array,
    flatten_binary_array,
    splitmix64_finalize,
)

_SPACE_MARK = "▁"
_RNG_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_UNIT_START = -1


class _Lattice(NamedTuple):
    """Lattice in CSR layout. The edges into node `n` are `first_edge[n]:first_edge[n + 1]`, longest piece first."""

    last_node: np.ndarray
    first_edge: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    chance: np.ndarray


class PieceModel:
    """The vocabulary of a byte-fallback SentencePiece model, as byte sequences with log-probabilities.

    Unigram models store log-probabilities directly. BPE scores are merge ranks, so their probabilities are
    derived from rank using Zipf's law. The model's normalization is skipped because it is irreversible, and a
    literal U+2581 is encoded with byte fallback so that it does not decode to a space.
    """

    def __init__(self, serialized: bytes):
        model = SentencePieceProcessor(model_proto=serialized)
        ids = range(model.get_piece_size())
        byte_ids = {
            int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)
        }
        if len(byte_ids) < 256:
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (i for i in ids if not any(check(i) for check in special_checks))
        pieces = {
            i: model.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
            for i in normal_ids
        }
        bytes_by_id = pieces | {i: bytes([byte]) for byte, i in byte_ids.items()}

        self._adds_space = model.id_to_piece(model.encode("a")[0]).startswith(
            _SPACE_MARK
        )
        self._spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in ids], pa.large_binary()
        )
        self._lengths = pc.binary_length(self._spellings).to_numpy().astype(np.int32)
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        self._is_character = np.array(
            [len(pieces.get(i, b"").decode()) == 1 for i in ids]
        )
        self._joinable = np.zeros(2**16, bool)
        self._joinable[
            [
                256 * left + right
                for piece in pieces.values()
                for left, right in pairwise(piece)
            ]
        ] = True
        self._steps, self._piece_after_step = _build_reversed_trie(pieces)
        self.log_probabilities = _to_log_probabilities(
            np.array([model.get_score(i) for i in ids])
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text, weighted by its probability to the power `alpha`."""
        data, offsets = flatten_binary_array(texts)
        if self._adds_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + np.concatenate([[0], np.cumsum(is_nonempty)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = build_binary_array(data, bounds).dictionary_encode()

        lattice = self._filter_forward(*flatten_binary_array(chunks.dictionary), alpha)
        # Random values depend only on the text's seed and the offset within it, not on the rest of the batch.
        rng_streams = (
            seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * _RNG_INCREMENT
        )
        rng_streams = np.repeat(rng_streams, np.diff(np.searchsorted(bounds, offsets)))
        piece_ending_at = self._sample_backward(
            lattice, lattice.last_node[chunks.indices.to_numpy()], bounds, rng_streams
        )
        piece_ends = np.flatnonzero(piece_ending_at >= 0)
        list_offsets = pa.array(np.searchsorted(piece_ends, offsets), pa.int32())
        return pa.ListArray.from_arrays(
            list_offsets, piece_ending_at[piece_ends], mask=texts.is_null()
        )

    def decode(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids to bytes, skipping control ids and null ids."""
        data, offsets = flatten_binary_array(self._spellings.take(piece_ids.flatten()))
        list_offsets = np.concatenate(
            [[0], np.cumsum(piece_ids.value_lengths().fill_null(0).to_numpy())]
        )
        texts = build_binary_array(data, offsets[list_offsets])
        if self._adds_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(piece_ids.is_valid(), texts, None).cast(pa.binary())

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> _Lattice:
        """Build the lattice for the chunks, with each edge's probability conditioned on reaching its end node."""
        # Number nodes by depth within their chunk, so each step of the pass covers a contiguous range of edges.
        depth = np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
        last_byte = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        depth = depth[last_byte]
        node_after = np.empty(len(data), np.int32)
        node_after[last_byte] = np.arange(len(data))
        node_before = np.roll(node_after, 1)
        node_before[offsets[:-1]] = _UNIT_START

        first_edge, piece_ids = self._edges(data, last_byte, depth)
        n_edges = np.diff(first_edge)
        source = node_before[
            np.repeat(last_byte + 1, n_edges) - self._lengths[piece_ids]
        ]
        score = (alpha * self.log_probabilities)[piece_ids]
        # The extra last entry is the shared start node of all chunks, with log-probability zero.
        forward = np.zeros(len(data) + 1)
        for start, stop in pairwise(np.cumsum(np.bincount(depth)).tolist()):
            edges = slice(first_edge[start], first_edge[stop])
            score[edges] += forward[source[edges]]
            forward[start:stop] = np.logaddexp.reduceat(
                score[edges], first_edge[start:stop] - edges.start
            )
        score -= np.repeat(forward[:-1], n_edges)
        edge_probs = np.exp(score, out=score).astype(np.float32)
        # Each node's last edge absorbs any probability mass lost to rounding.
        edge_probs[first_edge[1:] - 1] = np.inf
        return _Lattice(
            node_after[offsets[1:] - 1], first_edge, source, piece_ids, edge_probs
        )

    def _edges(
        self, data: np.ndarray, last_byte: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the pieces ending at each node, adding a byte fallback only if no single-character piece ends there."""
        edges_by_length = []
        needs_fallback = np.ones(len(data), bool)
        nodes = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        for length in count(1):
            transition = self._steps.get_indexer(
                256 * state + data[last_byte[nodes] - (length - 1)]
            )
            piece_ids = self._piece_after_step[transition]
            matched = np.flatnonzero(piece_ids >= 0)
            edges_by_length.append((nodes[matched], piece_ids[matched]))
            needs_fallback[nodes[matched[self._is_character[piece_ids[matched]]]]] = (
                False
            )
            active = np.flatnonzero((transition >= 0) & (depth[nodes] > length))
            if not len(active):
                break
            nodes = nodes[active]
            state = transition[active] + 1
        edges_by_length.insert(
            0,
            (
                np.flatnonzero(needs_fallback),
                self._byte_ids[data[last_byte[needs_fallback]]],
            ),
        )

        n_edges = np.zeros(len(data) + 1, np.int64)
        for nodes, _ in edges_by_length:
            n_edges[nodes] += 1
        first_edge = np.cumsum(n_edges)
        edge_piece_ids = np.empty(first_edge[-1], np.int32)
        for nodes, piece_ids in edges_by_length:
            first_edge[nodes] -= 1
            edge_piece_ids[first_edge[nodes]] = piece_ids
        return first_edge, edge_piece_ids

    def _sample_backward(
        self,
        lattice: _Lattice,
        nodes: np.ndarray,
        bounds: np.ndarray,
        rng_streams: np.ndarray,
    ) -> np.ndarray:
        """Sample a path from each chunk's last node to its start. Return the piece id ending at each byte, or -1."""
        piece_ending_at = np.full(bounds[-1], -1, np.int32)
        ends = bounds[1:]
        while len(nodes):
            edges = lattice.first_edge[nodes]
            residual = (
                splitmix64_finalize(rng_streams + ends.view(np.uint64) * _RNG_INCREMENT)
                >> 40
            ).astype(np.float32) / 2**24
            residual -= lattice.chance[edges]
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edges[pending] += 1
                residual[pending] -= lattice.chance[edges[pending]]
                pending = pending[residual[pending] >= 0]
            piece_ids = lattice.piece[edges]
            nodes = lattice.source[edges]
            piece_ending_at[ends - 1] = piece_ids
            active = np.flatnonzero(nodes != _UNIT_START)
            nodes = nodes[active]
            ends = (ends - self._lengths[piece_ids])[active]
            rng_streams = rng_streams[active]
        return piece_ending_at


def _build_reversed_trie(pieces: dict[int, bytes]) -> tuple[pd.Index, np.ndarray]:
    """Build a trie of reversed pieces. Return its transitions and the piece id that each completes, or -1.

    Transitions are keyed by `256 * state + byte`. The root is state 0, and transition `n` leads to state `n + 1`.
    A missing transition has index -1.
    """
    transitions: dict[int, int] = {}
    piece_by_transition = {}
    for piece_id, piece in pieces.items():
        state = 0
        for byte in reversed(piece):
            state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
        piece_by_transition[state - 1] = piece_id
    return pd.Index(list(transitions)), np.array(
        [piece_by_transition.get(i, -1) for i in range(len(transitions) + 1)], np.int32
    )


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())
