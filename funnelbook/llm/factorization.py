"""A factorization machine for binary classification over sets of hashed features (Rendle, 2010).

Each hash slot has a linear weight and a short vector of latent factors. Each pair of slots in a row contributes the dot
product of their vectors, which models positive or negative interactions between features.

Regularization keeps nearly all slots at zero, so only the active set is updated and stored. Each sweep checks the
gradient of every slot to decide which to activate. Factors have zero gradient at zero, so they are initialized along
the direction in which pairwise interactions explain most of the residual (Blondel, Fujino and Ueda, 2015). This finds
interactions even when neither feature is predictive on its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelbook.llm.arrays import (
    flat,
    is_run_start,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_ENTRIES_PER_STEP = 2**16
_INITIAL_ACTIVE_SIZE = 32
_MOMENTUM = 0.85


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        factors: Number of latent factors per slot; 0 reduces the model to logistic regression. The first factor is
            initialized from the active slots, and the others from all slots.
        sweeps: Number of passes over all slots. The active set may double on each pass.
        weight_sweeps: Number of initial sweeps that fit only linear weights, so interactions are fitted to the residual.
        steps: Number of proximal gradient steps after each sweep.
        weight_penalty, factor_penalty: L1 penalties on weights and factor vector norms, relative to the loss summed
            over all rows. They keep most slots at exactly zero, so long rows do not accumulate noise.
        relaxation: Penalty multiplier for the final refit of the active slots and their interactions.
        search_steps: Number of power iterations used to initialize a factor.
    """

    factors: int = 4
    sweeps: int = 8
    weight_sweeps: int = 3
    steps: int = 60
    weight_penalty: float = 0.5
    factor_penalty: float = 1.0
    relaxation: float = 0.1
    search_steps: int = 12
    seed: int = 0


@dataclass(frozen=True)
class Occurrences:
    """A sparse binary matrix in CSC layout: ``slots[i]`` occurs in ``rows[offsets[i]:offsets[i + 1]]``."""

    slots: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray
    height: int

    @classmethod
    def of(cls, slot_lists: pa.ChunkedArray) -> "Occurrences":
        """Build the matrix from rows given as lists of distinct 31-bit slots."""
        chunks = [flat(chunk) for chunk in slot_lists.chunks]
        num_rows = 0
        num_entries = 0
        entries = np.empty((sum(len(slots) for slots, _ in chunks), 2), "<i4")
        for slots, offsets in chunks:
            entries[num_entries : num_entries + len(slots)] = np.stack(
                [num_rows + parent_indices(offsets), slots], axis=1
            )
            num_rows = num_rows + len(offsets) - 1
            num_entries = num_entries + len(slots)
        entries.view("<i8").ravel().sort()
        starts = np.flatnonzero(is_run_start(entries[:, 1]))
        return cls(
            entries[starts, 1],
            entries[:, 0].copy(),
            np.append(starts, num_entries),
            num_rows,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of nonzero entries in each column."""
        return np.diff(self.offsets)

    def take(self, slots: np.ndarray) -> "Occurrences":
        """Select the columns for the given slots."""
        columns = np.searchsorted(self.slots, slots)
        counts = self.offsets[columns + 1] - self.offsets[columns]
        return Occurrences(
            slots,
            self.rows[concat_ranges(self.offsets[columns], counts)],
            lengths_to_offsets(counts),
            self.height,
        )

    def _steps(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield column ranges that fit in the CPU cache, each with its row indices and offsets."""
        boundaries = np.searchsorted(
            self.offsets, np.arange(0, len(self.rows), _ENTRIES_PER_STEP)
        )
        for start, stop in pairwise(np.union1d(boundaries, len(self.slots)).tolist()):
            offsets = self.offsets[start : stop + 1]
            yield slice(start, stop), self.rows[
                offsets[0] : offsets[-1]
            ], offsets - offsets[0]

    def by_column(self, values: np.ndarray) -> np.ndarray:
        """Sum per-row values over each column's nonzero entries (``X.T @ values``)."""
        totals = np.zeros(len(self.slots))
        for columns, rows, offsets in self._steps():
            totals[columns] = np.add.reduceat(values.take(rows), offsets[:-1])
        return totals

    def by_row(self, values: np.ndarray) -> np.ndarray:
        """Sum per-column values over each row's nonzero entries (``X @ values``)."""
        totals = np.zeros(self.height)
        for columns, rows, offsets in self._steps():
            totals += np.bincount(
                rows, np.repeat(values[columns], np.diff(offsets)), self.height
            )
        return totals


def _init_sparse_factor(
    matrix: Occurrences, errors: np.ndarray, steps: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a sparse factor, one value per column, whose pairwise products best offset the errors.

    Runs power iteration on the centred, error-weighted co-occurrence matrix without materializing it. An increasing
    hard threshold zeroes entries far below the largest, which removes spurious co-occurrences.
    """
    residuals = errors.mean() - errors
    frequencies = matrix.counts / matrix.height
    diagonal = matrix.by_column(residuals) * (1 - 2 * frequencies)
    factor = rng.normal(size=len(frequencies)) * np.sqrt(
        frequencies * (1 - frequencies)
    )
    for step in range(1, steps + 1):
        weighted = residuals * (matrix.by_row(factor) - frequencies @ factor)
        matvec = (
            matrix.by_column(weighted)
            - frequencies * weighted.sum()
            - diagonal * factor
        )
        if not matvec.any():
            return matvec
        # Adding the factor shifts the spectrum to favour the largest eigenvalue over a negative one of equal magnitude.
        factor = matvec / np.abs(matvec).max() + factor / np.abs(factor).max() / 2
        factor[np.abs(factor) < np.abs(factor).max() * (step / steps) ** 2 / 3] = 0
    return 2 * factor / np.linalg.norm(factor)


def _penalty_weights(matrix: Occurrences) -> np.ndarray:
    """Return per-column penalty weights. Frequent features accumulate more gradient noise, so are penalized more."""
    return matrix.counts**0.25


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _soft_threshold(
    values: np.ndarray, norms: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return values * np.maximum(1 - thresholds / np.maximum(norms, 1e-12), 0)


@dataclass(frozen=True)
class FactorizationMachine:
    """A sparse model that stores a weight and a column of factors for each of its sorted active ``slots``."""

    bias: float
    slots: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(
        self, columns: np.ndarray, rows: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-row logits and factor sums for a matrix with ones at ``(rows[i], columns[i])``."""
        linear_terms = self.weights - (self.factors**2).sum(axis=0) / 2
        has_factors = self.factors.any(axis=0)[columns]
        factor_cols = columns[has_factors]
        factor_rows = rows[has_factors]
        totals = np.zeros((len(self.factors), num_rows))
        for total, factor in zip(totals, self.factors):
            total += np.bincount(factor_rows, factor[factor_cols], num_rows)
        return (
            self.bias
            + np.bincount(rows, linear_terms[columns], num_rows)
            + (totals**2).sum(axis=0) / 2,
            totals,
        )

    def predict(self, rows: pa.ListArray) -> np.ndarray:
        """Return the positive-class probability for each row, given as a list of distinct slots."""
        slots, offsets = flat(rows)
        columns = pc.index_in(slots, pa.array(self.slots)).fill_null(-1).to_numpy()
        return _sigmoid(
            self._forward(
                columns[columns >= 0], parent_indices(offsets)[columns >= 0], len(rows)
            )[0]
        )

    def _on(self, slots: np.ndarray) -> Self:
        """Return the model reindexed to the given sorted slots, with new slots initialized to zero."""
        weights = np.zeros(len(slots))
        factors = np.zeros((len(self.factors), len(slots)))
        _, new_idx, old_idx = np.intersect1d(
            slots, self.slots, assume_unique=True, return_indices=True
        )
        weights[new_idx], factors[:, new_idx] = (
            self.weights[old_idx],
            self.factors[:, old_idx],
        )
        return FactorizationMachine(self.bias, slots, weights, factors)

    def _errors(
        self, matrix: Occurrences, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-row prediction errors and factor sums."""
        active = matrix.take(self.slots)
        logits, totals = self._forward(
            parent_indices(active.offsets), active.rows, active.height
        )
        return _sigmoid(logits) - labels, totals

    def _admitting(
        self,
        max_new_slots: int,
        matrix: Occurrences,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> Self:
        """Grow the active set with the top-ranked slots whose gradient exceeds their penalty."""
        errors, totals = self._errors(matrix, labels)
        grad_norms = np.sqrt(
            sum(
                matrix.by_column(errors * total) ** 2 for total in totals if total.any()
            )
        )
        scores = np.maximum(
            np.abs(matrix.by_column(errors)) / config.weight_penalty,
            grad_norms / config.factor_penalty,
        )
        candidates = np.flatnonzero(
            (scores > _penalty_weights(matrix)) & ~np.isin(matrix.slots, self.slots)
        )
        ranked = candidates[
            np.argsort(
                -scores[candidates] / np.sqrt(matrix.counts[candidates]), kind="stable"
            )
        ]
        return self._on(np.union1d(self.slots, matrix.slots[ranked[:max_new_slots]]))

    def _seeding(
        self,
        factor_idx: int,
        matrix: Occurrences,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> Self:
        """Initialize factor ``factor_idx`` from the strongest pairwise interactions between the columns."""
        rng = np.random.default_rng([config.seed, factor_idx])
        factor = _init_sparse_factor(
            matrix, self._errors(matrix, labels)[0], config.search_steps, rng
        )
        model = self._on(np.union1d(self.slots, matrix.slots[factor != 0]))
        model.factors[factor_idx] = factor[np.searchsorted(matrix.slots, model.slots)]
        return model

    def _descending(
        self,
        penalty_scale: float,
        matrix: Occurrences,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> Self:
        """Run proximal gradient descent on the active slots with scaled penalties, then prune all-zero slots.

        Each slot's step is scaled by its curvature. A step that does not lower the loss is retried at a lower rate.
        """
        matrix = matrix.take(self.slots)
        columns = parent_indices(matrix.offsets)
        rows = matrix.rows.astype(np.intp)
        costs = penalty_scale * _penalty_weights(matrix)
        weight_costs = config.weight_penalty * costs
        factor_costs = config.factor_penalty * costs
        candidate = self
        model = self
        best_loss = np.inf
        lr = 0.1
        for _ in range(config.steps):
            logits, totals = candidate._forward(columns, rows, matrix.height)
            penalty = weight_costs @ np.abs(
                candidate.weights
            ) + factor_costs @ np.linalg.norm(candidate.factors, axis=0)
            if (
                loss := np.logaddexp(0, np.where(labels, -logits, logits)).sum()
                + penalty
            ) < best_loss:
                previous = model
                model = candidate
                best_loss = loss
                lr = min(lr * 1.2, 1)
                errors = _sigmoid(logits) - labels
                weight_grads = matrix.by_column(errors)
                curvature = matrix.by_column(np.abs(errors)) + 0.1
                factor_grads = -weight_grads * model.factors
                for factor_idx in np.flatnonzero(model.factors.any(axis=1)):
                    factor_grads[factor_idx] += matrix.by_column(
                        errors * totals[factor_idx]
                    )
                factor_curvature = curvature + matrix.by_column(
                    np.abs(errors) * (totals**2).sum(axis=0)
                )
            else:
                previous, lr = model, lr / 2
            bias = (
                model.bias
                + _MOMENTUM * (model.bias - previous.bias)
                - lr * errors.sum() / np.abs(errors).sum()
            )
            weights = (
                model.weights
                + _MOMENTUM * (model.weights - previous.weights)
                - lr * weight_grads / curvature
            )
            factors = model.factors + _MOMENTUM * (model.factors - previous.factors)
            factors -= lr * factor_grads / factor_curvature
            weights = _soft_threshold(
                weights, np.abs(weights), lr * weight_costs / curvature
            )
            factors = _soft_threshold(
                factors,
                np.linalg.norm(factors, axis=0),
                lr * factor_costs / factor_curvature,
            )
            candidate = FactorizationMachine(float(bias), self.slots, weights, factors)
        return model._on(model.slots[(model.weights != 0) | model.factors.any(axis=0)])

    @classmethod
    def fit(
        cls, matrix: Occurrences, labels: np.ndarray, config: TrainingConfig
    ) -> Self:
        """Fit a model. Returns a bias-only model if either class is missing or there are no features."""
        positives = labels.sum()
        fit_args = (matrix, labels, config)
        prior = float(np.log((positives + 0.01) / (len(labels) - positives + 1)))
        model = cls(prior, matrix.slots[:0], np.zeros(0), np.zeros((config.factors, 0)))
        if not (0 < positives < len(labels) and len(matrix.slots)):
            return model
        for sweep in range(config.sweeps):
            model = model._admitting(_INITIAL_ACTIVE_SIZE << sweep, *fit_args)
            if 0 < (factor_idx := sweep + 1 - config.weight_sweeps) < config.factors:
                model = model._seeding(factor_idx, *fit_args)
            model = model._descending(1, *fit_args)
        if config.factors:
            model = model._seeding(0, matrix.take(model.slots), labels, config)
        return model._descending(config.relaxation, *fit_args)
