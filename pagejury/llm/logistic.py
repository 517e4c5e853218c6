"""Sparse logistic regression on the terms of a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pagejury.llm.arrays import sorted_distinct

SELECTION_STEPS = 4
TERMS_PER_STEP = 400
DESCENT_STEPS = 80
LEARNING_RATE = 0.3

_ENTRIES_PER_BATCH = 1 << 19

# A sparse row is an array of these entries, sorted by term.
ENTRY_DTYPE = np.dtype([("term", np.uint32), ("value", np.float32)])


@dataclass(frozen=True)
class TermMatrix:
    """A sparse COO matrix with ``height`` rows and one column per entry of ``terms``."""

    height: int
    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, sparse_rows: Sequence[np.ndarray]) -> TermMatrix:
        """Build a matrix from the terms that occur in at least two rows."""
        terms = _find_repeated_terms(
            np.concatenate([row["term"] for row in sparse_rows])
        )
        capacity, end = sum(map(len, sparse_rows)), 0
        rows, columns, values = (
            np.empty(capacity, dtype) for dtype in (np.int32, np.int32, np.float32)
        )
        for row_index, row in enumerate(sparse_rows):
            indices, row_values = _known_entries(terms, row)
            start, end = end, end + len(indices)
            rows[start:end], columns[start:end], values[start:end] = (
                row_index,
                indices,
                row_values,
            )
        return cls(len(sparse_rows), terms, rows[:end], columns[:end], values[:end])

    def only(self, column_mask: np.ndarray) -> TermMatrix:
        """Return the submatrix of the columns selected by ``column_mask``."""
        entry_mask = column_mask[self.columns]
        rows = self.rows[entry_mask]
        columns = (np.cumsum(column_mask, dtype=np.int32) - 1)[self.columns[entry_mask]]
        return TermMatrix(
            self.height, self.terms[column_mask], rows, columns, self.values[entry_mask]
        )

    def row_sums(self, term_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, term_weights[self.columns] * self.values, self.height
        )

    def term_sums(self, row_weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.terms))
        for start in range(0, len(self.rows), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            products = row_weights[self.rows[batch]] * self.values[batch]
            sums += np.bincount(self.columns[batch], products, len(sums))
        return sums


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights for the sorted ``terms`` and the dense inputs, plus a bias."""

    terms: np.ndarray
    term_weights: np.ndarray
    input_weights: np.ndarray
    bias: float

    def probability(self, sparse_row: np.ndarray, inputs: Sequence[float]) -> float:
        indices, values = _known_entries(self.terms, sparse_row)
        logit = (
            self.term_weights[indices] @ values
            + self.input_weights @ inputs
            + self.bias
        )
        return float(_sigmoid(logit))


def fit_logistic(
    matrix: TermMatrix,
    inputs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Minimise the weighted log loss with an L1 penalty of strength ``penalty``.

    Each forward selection step adds the terms that best explain the residuals, and terms are
    dropped when the penalty shrinks them to zero. Term weights are non-negative, so padding with
    benign text cannot cancel out a positive term. Rows with weight 0 are ignored. If either class
    is missing, the model predicts a constant: 1 if there are only positive rows, otherwise 0.
    """
    positive = weights @ labels
    negative = weights @ (1 - labels)
    if not positive or not negative:
        bias = np.inf if positive else -np.inf
        return LinearModel(
            matrix.terms[:0], np.zeros(0), np.zeros(inputs.shape[1]), bias
        )
    dense = np.column_stack([inputs, np.ones(matrix.height)])
    dense_weights = np.append(np.zeros(inputs.shape[1]), np.log(positive / negative))
    term_weights = np.zeros(len(matrix.terms))
    residuals = weights * (_sigmoid(dense @ dense_weights) - labels)
    noise_scale = np.sqrt(1 + matrix.term_sums(weights**2))
    for _ in range(SELECTION_STEPS):
        neg_gradient = -matrix.term_sums(residuals)
        top_indices = np.argsort(-neg_gradient / noise_scale, kind="stable")[
            :TERMS_PER_STEP
        ]
        active = term_weights != 0
        active[top_indices[neg_gradient[top_indices] > penalty]] = True
        initial_coefs = np.concatenate([term_weights[active], dense_weights])
        coefs, residuals = _run_proximal_descent(
            matrix.only(active), dense, labels, weights, penalty, initial_coefs
        )
        term_weights[active], dense_weights = np.split(coefs, [active.sum()])
    nonzero = term_weights != 0
    bias = dense_weights[-1]
    return LinearModel(
        matrix.terms[nonzero], term_weights[nonzero], dense_weights[:-1], bias
    )


def _run_proximal_descent(
    matrix: TermMatrix,
    dense: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    penalty: float,
    coefs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run proximal gradient descent with momentum and per-coefficient step sizes.

    The last coefficient is the bias.
    """
    n_terms = len(matrix.terms)
    penalties = np.append(np.full(len(coefs) - 1, penalty), 0)
    momentum = np.zeros_like(coefs)
    second_moment = np.zeros_like(coefs)
    for step in range(1, DESCENT_STEPS + 1):
        logits = matrix.row_sums(coefs[:n_terms]) + dense @ coefs[n_terms:]
        residuals = weights * (_sigmoid(logits) - labels)
        gradient = np.concatenate([matrix.term_sums(residuals), residuals @ dense])
        momentum += (gradient - momentum) / min(step, 3)
        second_moment += (gradient**2 - second_moment) / min(step, 10)
        step_sizes = (
            LEARNING_RATE
            * (1 - step / (DESCENT_STEPS + 1))
            / np.sqrt(second_moment + penalty**2)
        )
        updated = coefs - step_sizes * momentum
        coefs = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * penalties, 0
        )
        coefs[:n_terms] = coefs[:n_terms].clip(min=0)
    return coefs, residuals


def _find_repeated_terms(terms: np.ndarray) -> np.ndarray:
    terms.sort()
    return sorted_distinct(terms[1:][terms[1:] == terms[:-1]])


def _known_entries(
    vocabulary: np.ndarray, sparse_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into the sorted ``vocabulary`` and the values of a row's known terms."""
    indices = np.searchsorted(vocabulary, sparse_row["term"]).astype(np.int32)
    found = indices < len(vocabulary)
    found[found] = vocabulary[indices[found]] == sparse_row["term"][found]
    return indices[found], sparse_row["value"][found]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
