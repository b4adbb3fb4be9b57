"""A GRU network for next-token prediction with a class-factored softmax.

A token packs a *symbol* into its low bits and a *mark* into the bits above. The mark distinguishes tokens that share a
symbol: it has its own embedding, and its first digits are predicted by additional softmax levels.

Arrays hold one column per token, so gates and softmax sums are vectorized over whole rows.
"""

from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from filmlake.llm.arrays import (
    chunk_by_size,
    sizes_to_offsets,
    element_row_indices,
    concat_ranges,
    approx_exp,
    run_offsets,
    sigmoid,
)

# End-of-document token, also used as the start token before a document's first word.
END = 0
SYMBOL_BITS, MARK_BITS = 16, 15
DIGITS, RADIX = 2, 32

_DIGIT_BITS = RADIX.bit_length() - 1
_SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
_PADDING = -1
_SAFE_SCORE, _LOWEST_SCORE = 60, -85
_SCORED_TOKENS_PER_WINDOW = 60_000
_TARGETS_PER_STEP = 2000


class _SoftmaxLevel(NamedTuple):
    """One softmax level: its weight matrix ``name``, each target's label, and (weight rows, targets) slice pairs.

    If the outcomes have prior frequencies, ``nodes`` holds each target's row index into the prior table ``shares``.
    """

    name: str
    outcomes: np.ndarray
    groups: Iterator[tuple[slice, slice]]
    shares: np.ndarray | None = None
    nodes: np.ndarray | None = None


class GRUNetwork:
    """A GRU language model with all weights in one flat ``parameters`` vector, so that replicas can be averaged.

    A token's probability is the product of the probabilities of its class, its symbol within the class, and each digit.
    Classes are contiguous symbol ranges with similar sums of square-root frequencies, so a prediction costs about the
    square root of the symbol count. Digit logits are computed per class and reweight the symbol's own digit priors.
    """

    def __init__(
        self,
        counts: np.ndarray,
        width: int,
        leaf_counts: np.ndarray = np.zeros(0),
        mark_rows: int = 1,
    ):
        """Initialize the network to predict each symbol in proportion to ``counts``, which must be positive.

        The last symbols are shared. Each has a row in ``leaf_counts`` with its token counts per digit combination.
        """
        leaves = leaf_counts.reshape(-1, RADIX**DIGITS) + 1e-9
        sqrt_counts = np.sqrt(counts)
        self._first_shared = len(counts) - len(leaves)
        levels = (
            leaves.reshape(-1, RADIX, RADIX**height).sum(axis=2)
            for height in reversed(range(DIGITS))
        )
        self._digit_shares = [
            (level / level.sum(axis=1, keepdims=True)).astype(np.float32)
            for level in levels
        ]
        classes = (
            (np.cumsum(sqrt_counts) - sqrt_counts)
            / sqrt_counts.sum()
            * len(counts) ** 0.5
        ).astype(int)
        self._class_offsets = run_offsets(
            classes + (np.arange(len(counts)) >= self._first_shared)
        )
        self._first_shared_class = int(
            np.searchsorted(self._class_offsets, self._first_shared)
        )
        sizes = np.diff(self._class_offsets)
        totals = np.add.reduceat(counts, self._class_offsets[:-1])
        self._class_of = np.append(element_row_indices(sizes), len(sizes)).astype(
            np.uint16
        )
        self._width = width
        self._shapes = {
            "embeddings": (width, len(counts)),
            "marks": (width, mark_rows),
            "entry": (3 * width, width),
            "gate_bias": (3 * width, 1),
            "recurrent": (3 * width, width),
            "classes": (len(sizes), width + 1),
            "symbols": (len(counts), width + 1),
            "digits": (
                (len(sizes) - self._first_shared_class) * DIGITS * RADIX,
                width + 1,
            ),
        }
        self.parameters = np.zeros(
            sum(rows * columns for rows, columns in self._shapes.values()), np.float32
        )
        weights = self.parts(self.parameters)
        rng = np.random.default_rng(0)
        for name, scale in (
            ("embeddings", 0.5),
            ("entry", width**-0.5),
            ("recurrent", 0.5 * width**-0.5),
        ):
            weights[name][:] = scale * rng.standard_normal(self._shapes[name])
        # Initialize the update gate biases for memory timescales from one token to a few dozen.
        weights["gate_bias"][width : 2 * width, 0] = np.linspace(-1, 3, width)
        weights["classes"][:, -1] = np.log(totals / totals.sum())
        weights["symbols"][:, -1] = np.log(counts / np.repeat(totals, sizes))

    def log_chances(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return two rows of natural logs: each token's symbol probability, and its digits' probability-to-prior ratio.

        Documents end with ``END`` and are processed as a batch, longest first. Hidden states carry over between
        windows of time steps, so memory stays bounded while each token is conditioned on all preceding tokens.
        """
        weights = self.parts(self.parameters)
        sizes = np.diff(offsets)
        width = self._width
        cell = _cell_matrix(weights)
        order = np.argsort(-sizes, kind="stable")
        batch_sizes = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        log_probs, state = (
            np.zeros(shape, self.parameters.dtype)
            for shape in ((2, len(tokens)), (width, len(sizes)))
        )
        for window in chunk_by_size(batch_sizes, _SCORED_TOKENS_PER_WINDOW):
            doc_indices = order[concat_ranges(0, batch_sizes[window])]
            positions = (
                offsets[doc_indices]
                + window.start
                + element_row_indices(batch_sizes[window])
            )
            # Each document is preceded by the previous document's END; index -1 wraps around to the last END.
            cell_inputs = _cell_inputs(weights, tokens[positions - 1])
            for start, end in pairwise(sizes_to_offsets(batch_sizes[window]).tolist()):
                cell_inputs[width:-1, start:end] = state = state[:, : end - start]
                cell_inputs[width:-1, start:end] = state = _gru_step(
                    cell @ cell_inputs[:, start:end], state
                )[0]
            log_probs[0, positions], log_probs[1, positions] = self._predict(
                weights, cell_inputs[width:], tokens[positions]
            )[0]
        return log_probs

    def gradients(
        self, tokens: np.ndarray, lanes: int, steps: int
    ) -> Iterator[tuple[float, np.ndarray]]:
        """Yield each window's negative log likelihood and gradient, using truncated backpropagation through time.

        The tokens are split into ``lanes`` parallel sequences. The hidden state carries over between windows and
        resets at document boundaries; gradients propagate only through the window's ``steps``. The loss excludes
        the digit priors, which do not depend on the parameters. Unlike in scoring, the softmax uses
        :func:`approx_exp`, whose error is far below the gradient noise between windows.
        """
        length = -(-len(tokens) // lanes)
        targets = np.pad(
            tokens, (0, lanes * length - len(tokens)), constant_values=_PADDING
        )
        inputs, targets = (
            x.reshape(lanes, length).T.copy()
            for x in (np.append(END, targets[:-1]), targets)
        )
        state = np.zeros((self._width, lanes), self.parameters.dtype)
        for start in range(0, length, steps):
            window = slice(start, start + steps)
            loss, gradient, state = self._backpropagate(
                inputs[window], targets[window], state
            )
            yield loss, gradient

    def parts(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector with the layout of ``parameters`` into named matrix views."""
        parts = np.split(
            vector,
            np.cumsum([rows * columns for rows, columns in self._shapes.values()])[:-1],
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self._shapes.items(), parts)
        }

    def _backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple:
        width, (steps, lanes), gradient = (
            self._width,
            inputs.shape,
            np.zeros_like(self.parameters),
        )
        weights = self.parts(self.parameters)
        grads = self.parts(gradient)
        cell = _cell_matrix(weights)
        state_mask = (inputs != END).astype(state.dtype, "C")
        input_ids = np.maximum(inputs, 0)
        states = np.ones((width + 1, steps, lanes), state.dtype)
        history = []
        for step in range(steps):
            cell_inputs = _cell_inputs(weights, input_ids[step])
            prev_state = np.multiply(state, state_mask[step], out=cell_inputs[width:-1])
            state, activations = _gru_step(cell @ cell_inputs, prev_state)
            states[:-1, step] = state
            history.append((cell_inputs, *activations))

        log_probs, d_output = self._predict(
            weights, states.reshape(width + 1, -1), targets.ravel(), grads
        )
        d_state = np.zeros_like(state)
        d_cell = np.zeros_like(cell)
        d_sums = np.empty((4 * width, lanes), state.dtype)
        # Reuse the buffer: once a step's output gradient is consumed, its embedding gradient overwrites it.
        d_output = d_embeddings = d_output.reshape(width, steps, lanes)
        d_reset, d_update, d_candidate, d_recurrent = d_sums.reshape(4, width, lanes)
        for step in reversed(range(steps)):
            cell_inputs, reset, update, candidate, recurrent, gated_delta = history[
                step
            ]
            d_state += d_output[:, step]
            d_skip = d_state * update
            d_tanh = np.subtract(d_state, d_skip, out=d_state)
            np.multiply(d_tanh, gated_delta, out=d_update)
            np.multiply(d_tanh, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate, reset, out=d_recurrent)
            np.multiply(d_candidate - d_recurrent, recurrent, out=d_reset)
            d_cell += d_sums @ cell_inputs.T
            d_embeddings[:, step], d_state = (cell[:, :-1].T @ d_sums).reshape(
                2, width, lanes
            )
            d_state += d_skip
            d_state *= state_mask[step]

        grads["entry"][:], grads["gate_bias"][:] = (
            d_cell[: 3 * width, :width],
            d_cell[: 3 * width, -1:],
        )
        grads["recurrent"][:] = np.delete(
            d_cell[:, width:-1], slice(2 * width, 3 * width), axis=0
        )
        for name, columns in _embedding_columns(weights, input_ids.ravel()).items():
            for row, token_grads in zip(grads[name], d_embeddings):
                row += np.bincount(columns, token_grads.ravel(), len(row))
        return -float(log_probs.sum()), gradient, state

    def _predict(
        self,
        weights: dict,
        states: np.ndarray,
        targets: np.ndarray,
        grads: dict | None = None,
    ) -> tuple:
        """Return both log terms per target. With ``grads``, also accumulate output gradients and return state gradients."""
        classes = self._class_of.take(targets & _SYMBOL_MASK, mode="clip")
        order = np.argsort(classes, kind="stable")
        bounds = sizes_to_offsets(
            np.bincount(classes, minlength=len(self._class_offsets))
        ).tolist()
        states = states.take(order, axis=1, mode="clip")
        targets = targets[order].astype(np.intp)
        # States lie in [-1, 1], so the L1 norms of the weight rows bound the logits.
        logit_bound = max(
            np.abs(weights[name]).sum(axis=1).max(initial=0)
            for name in ("classes", "symbols", "digits")
        )
        log_probs = np.zeros((2, len(targets)), states.dtype)
        positions = np.arange(_TARGETS_PER_STEP)
        d_states = np.zeros_like(states[:-1]) if grads else None
        for name, outcomes, groups, priors, nodes in self._levels(
            targets[: bounds[-2]], classes[order], bounds
        ):
            target_logits = np.zeros_like(log_probs[0])
            normalizers = np.ones_like(log_probs[0])
            for rows, columns in groups:
                matrix = weights[name][rows]
                inputs = states[:, columns]
                scores = matrix @ inputs
                target_indices = (
                    outcomes[columns] * scores.shape[1] + positions[: scores.shape[1]]
                )
                scores.take(target_indices, out=target_logits[columns], mode="clip")
                if logit_bound > _SAFE_SCORE:
                    max_logits = scores.max(axis=0)
                    target_logits[columns] -= max_logits
                    scores = np.maximum(scores - max_logits, _LOWEST_SCORE)
                scores = approx_exp(scores) if grads else np.exp(scores, out=scores)
                if priors is not None:
                    scores *= priors.take(nodes[columns], axis=0).T
                normalizer = np.matmul(
                    np.ones(len(scores), scores.dtype), scores, out=normalizers[columns]
                )
                if grads:
                    scores.ravel()[target_indices] -= normalizer
                    scores *= 1 / normalizer
                    grads[name][rows] += scores @ inputs.T
                    d_states[:, columns] += matrix[:, :-1].T @ scores
            log_probs[0 if priors is None else 1] += target_logits - np.log(normalizers)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs.take(inverse_order, axis=1), (
            d_states.take(inverse_order, axis=1, mode="clip") if grads else None
        )

    def _levels(
        self, targets: np.ndarray, classes: np.ndarray, bounds: list[int]
    ) -> Iterator[_SoftmaxLevel]:
        """Yield the softmax levels for targets sorted by class, with class boundaries at ``bounds``."""
        offsets = self._class_offsets
        classes = classes[: len(targets)].astype(np.intp)
        spans = list(pairwise(bounds))
        yield _SoftmaxLevel(
            "classes",
            classes,
            _iter_softmax_blocks([(0, len(offsets) - 1)], [(0, len(targets))]),
        )
        yield _SoftmaxLevel(
            "symbols",
            (targets & _SYMBOL_MASK) - offsets[classes],
            _iter_softmax_blocks(pairwise(offsets.tolist()), spans),
        )
        leaves = get_leaf_indices(targets, self._first_shared)
        for level, priors in enumerate(self._digit_shares):
            paths = leaves >> _DIGIT_BITS * (DIGITS - 1 - level)
            rows = (
                (row_start, row_start + RADIX)
                for row_start in count(level * RADIX, DIGITS * RADIX)
            )
            groups = _iter_softmax_blocks(rows, spans[self._first_shared_class : -1])
            yield _SoftmaxLevel(
                "digits", paths & RADIX - 1, groups, priors, paths >> _DIGIT_BITS
            )


def get_leaf_indices(tokens: np.ndarray, first_shared: int) -> np.ndarray:
    """Return the flat indices into ``leaf_counts`` for tokens with shared symbols."""
    return ((tokens & _SYMBOL_MASK) - first_shared) * RADIX**DIGITS + (
        tokens >> SYMBOL_BITS & RADIX**DIGITS - 1
    )


def _iter_softmax_blocks(
    rows: Iterable[tuple[int, int]], spans: Iterable[tuple[int, int]]
) -> Iterator[tuple[slice, slice]]:
    """Yield (weight rows, targets) slices sized to fit the CPU cache. Single-outcome groups need no softmax."""
    for (row_start, row_end), (start, end) in zip(rows, spans):
        for block_start in range(
            start, end if row_end - row_start > 1 else start, _TARGETS_PER_STEP
        ):
            yield slice(row_start, row_end), slice(
                block_start, min(block_start + _TARGETS_PER_STEP, end)
            )


def _cell_matrix(weights: dict) -> np.ndarray:
    """Fuse the GRU cell's weights into one matrix, so that each step needs a single matrix multiplication.

    Columns correspond to the embedding, the hidden state and a bias. Rows produce the pre-activations of the reset
    gate, the update gate, and the input and recurrent terms of the candidate state.
    """
    width = weights["entry"].shape[1]
    cell = np.zeros((4 * width, 2 * width + 1), weights["entry"].dtype)
    cell[: 3 * width, :width], cell[: 3 * width, -1:] = (
        weights["entry"],
        weights["gate_bias"],
    )
    cell[: 2 * width, width:-1], cell[3 * width :, width:-1] = np.split(
        weights["recurrent"], [2 * width]
    )
    return cell


def _embedding_columns(weights: dict, tokens: np.ndarray) -> dict[str, np.ndarray]:
    marks = tokens >> SYMBOL_BITS
    n_buckets = weights["marks"].shape[1]
    columns = {
        "embeddings": tokens & _SYMBOL_MASK,
        "marks": marks - marks // n_buckets * n_buckets,
    }
    return {name: indices.astype(np.intp) for name, indices in columns.items()}


def _cell_inputs(weights: dict, tokens: np.ndarray) -> np.ndarray:
    """Build each token's cell input: summed symbol and mark embeddings, uninitialized state rows, and a 1 for the bias."""
    width = len(weights["embeddings"])
    cell_inputs = np.empty((2 * width + 1, len(tokens)), weights["embeddings"].dtype)
    columns = _embedding_columns(weights, tokens)
    np.add(
        *(weights[name].take(columns[name], axis=1, mode="clip") for name in columns),
        out=cell_inputs[:width],
    )
    cell_inputs[-1] = 1
    return cell_inputs


def _gru_step(sums: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Run one GRU step and return the next state and the activations for backpropagation. Overwrites ``sums``."""
    gates, (reset, update, candidate, recurrent) = sums[: 2 * len(state)], sums.reshape(
        4, *state.shape
    )
    sigmoid(gates, out=gates)
    recurrent *= reset
    candidate += recurrent
    gated_delta = state - np.tanh(candidate, out=candidate)
    gated_delta *= update
    return candidate + gated_delta, (reset, update, candidate, recurrent, gated_delta)
