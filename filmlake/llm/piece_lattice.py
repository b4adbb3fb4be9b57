"""Build the lattice of all SentencePiece segmentations of words, and sample paths through it."""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from filmlake.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets, splitmix64

# This sentinel byte never occurs in UTF-8, so no piece can span it.
_WORD_END = 0xFF


class PieceVocabulary:
    """A model's pieces as bytes, with their log probabilities and a trie for prefix matching.

    The SentencePiece whitespace marker is stored as a regular space. A literal marker in the input therefore matches
    no piece and uses byte fallback, which keeps decoding lossless.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.unknown_id = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if (self.byte_ids == self.unknown_id).any():
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        texts = [model.id_to_piece(i).replace("▁", " ") for i in ids]
        piece_bytes = {i: text.encode() for i, text in zip(ids, texts)}
        fallbacks = {self.unknown_id: "�".encode()} | {
            int(i): bytes([byte]) for byte, i in enumerate(self.byte_ids)
        }

        self.spellings = pa.array(
            [piece_bytes.get(i) or fallbacks.get(i, b"") for i in range(len(model))],
            pa.binary(),
        )
        self.stay_within_words = not any(" " in text.lstrip(" ") for text in texts)
        self.is_character = np.zeros(len(model), bool)
        self.is_character[ids] = [len(text) == 1 for text in texts]
        self.log_probabilities = np.zeros(len(model))
        self.log_probabilities[ids] = _log_probabilities(
            np.array([model.get_score(i) for i in ids])
        )

        nodes = {b"": 0}
        for piece in piece_bytes.values():
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        self._children = np.zeros(256 * len(nodes), np.min_scalar_type(len(nodes)))
        self._children[
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
        ] = range(1, len(nodes))
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in piece_bytes.values()]] = ids

    def matches(self, data: np.ndarray) -> list[tuple[np.ndarray, int, np.ndarray]]:
        """Return all piece matches as ``(starts, length, ids)`` tuples, in ascending order of length.

        Byte fallback matches, for characters with no single-character piece, come first.
        """
        results, needs_fallback = [], data != _WORD_END
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            nodes = self._children[(nodes << 8) | data[len(results) :][starts]]
            active = np.flatnonzero(nodes > 0)
            starts = starts[active]
            nodes = nodes[active].astype(np.int64)
            ids = self._piece_at[nodes]
            terminal = np.flatnonzero(ids >= 0)
            results.append((starts[terminal], len(results) + 1, ids[terminal]))
        for starts, length, ids in results[:4]:
            needs_fallback[
                starts[self.is_character[ids]][:, None] + np.arange(length)
            ] = False
        fallback_starts = np.flatnonzero(needs_fallback)
        return [(fallback_starts, 1, self.byte_ids[data[fallback_starts]]), *results]


@lru_cache(maxsize=1)
def load_pieces(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return log probabilities: unigram scores are used as is, and BPE ranks are converted using Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(weights / weights.sum())


class Lattice:
    """A forward-filtered segmentation lattice over distinct words.

    Nodes are byte boundaries and edges are pieces. Every path passes through the *cut nodes*, which no piece spans.
    The spans between cut nodes are independent, so they are processed together, one byte per vectorised step.
    """

    def __init__(
        self,
        vocab: PieceVocabulary,
        word_bytes: np.ndarray,
        offsets: np.ndarray,
        alpha: float,
    ):
        data = np.insert(word_bytes, offsets[1:], _WORD_END)
        self._word_starts = offsets + np.arange(len(offsets))
        matches = vocab.matches(data)
        positions = np.arange(len(data))
        max_ends = positions.copy()
        in_degree = np.zeros(len(data), np.int16)
        for starts, length, _ in matches:
            max_ends[starts] = starts + length
            in_degree[length:][starts] += 1
        self._is_cut = np.concatenate(
            [[True], np.maximum.accumulate(max_ends)[:-1] <= positions[1:]]
        )

        nodes = np.flatnonzero(in_degree > 0)
        self._stretch_ends = nodes[self._is_cut[nodes]]
        depths = nodes - np.maximum.accumulate(positions * self._is_cut)[nodes - 1]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        nodes = nodes[order]
        edge_offsets = sizes_to_offsets(in_degree[nodes])
        self._first_edge = np.zeros(len(data), np.int64)
        self._first_edge[nodes] = edge_offsets[:-1]
        self._sources = np.empty(edge_offsets[-1], np.int64)
        self._ids = np.empty(edge_offsets[-1], np.int32)
        next_slot = self._first_edge.copy()
        for starts, length, ids in reversed(matches):
            edges = next_slot[length:][starts]
            self._sources[edges], self._ids[edges], next_slot[length:][starts] = (
                starts,
                ids,
                edges + 1,
            )
        scores = (alpha * vocab.log_probabilities)[self._ids]
        self._chances = self._filter_forward(
            scores, nodes, edge_offsets, run_offsets(depths[order])
        )

    def _filter_forward(
        self,
        scores: np.ndarray,
        nodes: np.ndarray,
        edge_offsets: np.ndarray,
        depth_offsets: np.ndarray,
    ):
        """Return each edge's probability, conditional on the path reaching that edge's target node."""
        forward = np.zeros(len(self._is_cut))
        totals = np.empty(len(nodes))
        is_inner = ~self._is_cut[nodes]
        for start, end in pairwise(depth_offsets.tolist()):
            incoming = slice(edge_offsets[start], edge_offsets[end])
            scores[incoming] += forward[self._sources[incoming]]
            totals[start:end] = np.logaddexp.reduceat(
                scores[: incoming.stop], edge_offsets[start:end]
            )
            forward[nodes[start:end]] = totals[start:end] * is_inner[start:end]
        edge_probs = np.exp(
            (scores - np.repeat(totals, np.diff(edge_offsets))).astype(np.float32)
        )
        # Each node's last edge absorbs any probability mass lost to rounding.
        edge_probs[edge_offsets[1:] - 1] = np.inf
        return edge_probs

    def sample(
        self, word_ids: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-sample a path for each word occurrence and return the piece start offsets and ids in text order.

        ``offsets`` are the occurrences' positions in the text. Each random draw depends only on the occurrence's seed
        and the position within the word.
        """
        span_offsets = np.searchsorted(self._stretch_ends, self._word_starts)
        n_spans = np.diff(span_offsets)[word_ids]
        word_starts = self._word_starts[word_ids]
        nodes = self._stretch_ends[concat_ranges(span_offsets[word_ids], n_spans)]
        shifts = np.repeat(offsets[:-1] - word_starts, n_spans)
        seeds = np.repeat(seeds - word_starts, n_spans)
        sampled_ids = np.full(offsets[-1], -1, np.int32)
        while len(nodes):
            random_bits = splitmix64((seeds + nodes).view(np.uint64)) >> np.uint64(40)
            edges = self._first_edge[nodes]
            residual = (
                random_bits.astype(np.int32).astype(np.float32) / (1 << 24)
                - self._chances[edges]
            )
            pending = np.arange(len(nodes))
            while len(rejected := np.flatnonzero(residual >= 0)):
                pending = pending[rejected]
                edges[pending] = next_edges = edges[pending] + 1
                residual = residual[rejected] - self._chances[next_edges]
            nodes = self._sources[edges]
            sampled_ids[nodes + shifts] = self._ids[edges]
            active = np.flatnonzero(~self._is_cut[nodes])
            nodes = nodes[active]
            shifts = shifts[active]
            seeds = seeds[active]
        starts = np.flatnonzero(sampled_ids >= 0)
        return starts, sampled_ids[starts]
