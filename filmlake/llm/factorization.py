"""A fixed-size factorization machine over hashed terms.

Every term is hashed to a weight in a shared table. Its feature value there is scaled down by text length, so that
thousands of terms cannot accumulate to decide the prediction. An informative term also gets a dedicated slot, with no
length normalisation, holding a weight and a low-rank factor vector. Each pair of such terms in a text contributes the
dot product of their factors. All pairwise interactions are summed in time linear in the number of terms.
"""

import copy
from dataclasses import dataclass

import numpy as np

from filmlake.llm.arrays import row_sums, sigmoid
from filmlake.llm.features import SparseRows

DEDICATED_SLOTS = 1 << 12
SHARED_SLOTS = 1 << 16

_EMPTY_SLOT = np.iinfo(np.int64).max
# L2 norm of a text's feature vector in the shared table.
_SHARED_LENGTH = 0.5
_FACTOR_INIT_SCALE = 0.1
# Fraction of a term's standalone weight used as its prior, since a word and its stems share one weight.
_PRIOR_SHARE = 0.28
_SHARED_PENALTY = 1.0
_OWN_PENALTY = 0.3
_FACTOR_PENALTY = 1.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A factorization machine with all trainable values stored in the flat ``parameters`` vector.

    ``own_terms`` holds the term in each dedicated slot, and ``priors`` the weight it is regularised towards. With a
    zero prior, an insult only ever seen alongside others would get too little weight to be detected on its own.
    """

    own_terms: np.ndarray
    priors: np.ndarray
    parameters: np.ndarray

    @classmethod
    def constant(cls, log_odds: float, rank: int) -> "FactorizationMachine":
        parameters = np.append(
            log_odds, np.zeros(SHARED_SLOTS + (1 + rank) * DEDICATED_SLOTS)
        )
        return cls(
            np.full(DEDICATED_SLOTS, _EMPTY_SLOT), np.zeros(DEDICATED_SLOTS), parameters
        )

    @staticmethod
    def parts(vector: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the bias, shared weights, dedicated weights and factors (one column per dedicated slot)."""
        *weights, factors = np.split(
            vector, np.cumsum([1, SHARED_SLOTS, DEDICATED_SLOTS])
        )
        return *weights, factors.reshape(-1, DEDICATED_SLOTS)

    def penalty(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the weighted L2 penalty on deviations from the priors, with its gradient and Hessian diagonal."""
        deviations = self.parameters.copy()
        sizes = [part.size for part in self.parts(self.parameters)]
        self.parts(deviations)[2][:] -= self.priors
        strengths = np.repeat(
            [1e-6, _SHARED_PENALTY, _OWN_PENALTY, _FACTOR_PENALTY], sizes
        )
        return strengths @ deviations**2 / 2, strengths * deviations, strengths

    def admitting(
        self, standalone_weights: dict[int, float]
    ) -> "FactorizationMachine | None":
        """Return a copy with free slots assigned to new terms in order, initialised from their standalone weights.

        Return ``None`` if no term is added.
        """
        free_slots = np.flatnonzero(self.own_terms == _EMPTY_SLOT)
        existing_terms = set(self.own_terms.tolist())
        new_terms = [term for term in standalone_weights if term not in existing_terms][
            : len(free_slots)
        ]
        updated = copy.deepcopy(self)
        *_, weights, factors = self.parts(updated.parameters)
        for slot, term in zip(free_slots, new_terms):
            updated.own_terms[slot] = term
            updated.priors[slot] = weights[slot] = (
                _PRIOR_SHARE * standalone_weights[term]
            )
        # Perturb all occupied slots: zero factors have no gradient, and an existing term may interact with a new one.
        noise = np.random.default_rng(len(existing_terms)).normal(
            0, _FACTOR_INIT_SCALE, factors.shape
        )
        factors += noise * (updated.own_terms != _EMPTY_SLOT)
        return updated if new_terms else None

    def features(self, terms: SparseRows) -> tuple[SparseRows, SparseRows]:
        """Map term counts to shared and dedicated features. A repeated term's dedicated value saturates at 2."""
        scales = (_SHARED_LENGTH / np.sqrt(np.maximum(terms.sizes, 1))).astype(
            np.float32
        )
        shared = SparseRows(
            terms.columns & SHARED_SLOTS - 1,
            np.repeat(scales, terms.sizes),
            terms.offsets,
        )
        dedicated = terms.among(self.own_terms)
        return shared, dedicated._replace(values=2 - 1 / dedicated.values)

    def log_odds(self, terms: SparseRows) -> np.ndarray:
        return self._forward(*self.features(terms))[0]

    def loss_sums(self, terms: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the summed logistic loss, its gradient and its Gauss-Newton diagonal, concatenated in that order."""
        shared, dedicated = self.features(terms)
        log_odds, other_factor_sums = self._forward(shared, dedicated)
        probs = sigmoid(log_odds)
        jacobians = [(shared, SHARED_SLOTS), (dedicated, DEDICATED_SLOTS)]
        jacobians += [
            (dedicated._replace(values=dedicated.values * row), DEDICATED_SLOTS)
            for row in other_factor_sums
        ]
        sums = [[np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum()]]
        for per_example, power in ((probs - labels, 1), (probs * (1 - probs), 2)):
            sums.append([per_example.sum()])
            for rows, size in jacobians:
                sums.append(
                    np.bincount(
                        rows.columns,
                        np.repeat(per_example, rows.sizes) * rows.values**power,
                        size,
                    )
                )
        return np.concatenate(sums)

    def _forward(
        self, shared: SparseRows, dedicated: SparseRows
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log odds and, for each dedicated term, the sum of the other terms' scaled factors."""
        bias, shared_weights, dedicated_weights, factors = self.parts(self.parameters)
        scaled = factors[:, dedicated.columns] * dedicated.values
        other_factor_sums = (
            np.repeat(row_sums(scaled, dedicated.offsets), dedicated.sizes, axis=1)
            - scaled
        )
        term_scores = dedicated_weights[dedicated.columns] * dedicated.values + 0.5 * (
            scaled * other_factor_sums
        ).sum(axis=0)
        shared_scores = row_sums(
            shared_weights.take(shared.columns) * shared.values, shared.offsets
        )
        return (
            bias + shared_scores + row_sums(term_scores, dedicated.offsets),
            other_factor_sums,
        )
