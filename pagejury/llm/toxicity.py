"""Toxicity scoring with a chain of linear classifiers.

Categories are predicted in sequence. Each model's features are the text's terms and the predicted
probabilities of all earlier categories. Training uses out-of-fold predictions for these
probabilities, so later models learn how reliable they are on unseen text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagejury.llm.arrays import HASH_BASE, hash_values, iter_rows
from pagejury.llm.frames import rowwise_udf, utf8_bytes
from pagejury.llm.logistic import ENTRY_DTYPE, LinearModel, TermMatrix, fit_logistic
from pagejury.llm.words import tokenize_words
from pagejury.scratch import pin, short_lived_scratch

THRESHOLD = 0.5
SHORTEST_STEM, LONGEST_STEM = 3, 7
TYPICAL_WORDS = 400


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one model per category, in prediction order."""

    models: dict[str, LinearModel]

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``toxicity``, a struct with the probability of each category.

        Rows are scored independently and texts are not truncated. A null text, or one without
        words, scores 0 in every category.
        """
        return docs.withColumn("toxicity", self._scores(text_col))

    def keep_clean(
        self,
        docs: DataFrame,
        categories: Sequence[str],
        threshold: float = THRESHOLD,
        text_col: str = "text",
    ) -> DataFrame:
        """Return the rows that score below ``threshold`` in all ``categories``, unchanged."""
        scores = self._scores(text_col)
        return docs.filter(
            F.array_max(F.array(*(scores[name] for name in categories))) < threshold
        )

    def _scores(self, text_col: str) -> Column:
        return_type = pa.struct(dict.fromkeys(self.models, pa.float64()))
        return rowwise_udf(self._probabilities, return_type)(utf8_bytes(text_col))

    def _probabilities(self, text: bytes) -> tuple[float, ...]:
        terms, scores = _extract_term_features(text), []
        for model in self.models.values():
            scores.append(model.probability(terms, scores) if len(terms) else 0.0)
        return tuple(scores)


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    folds: int = 3,
    penalty: float = 0.3,
    max_rows: int = 12_000,
    max_terms: int = 4_000_000,
) -> ToxicityChain:
    """Train a chain on the binary ``categories`` columns of ``labels``, joined to ``docs`` by id.

    The chain is fitted on a sample of at most ``max_rows`` labelled documents with at most
    ``max_terms`` terms in total. Rare label combinations are sampled first and reweighted to their
    true proportions. Null labels are treated as unknown. Duplicate rows count once, and conflicting
    labels resolve to 1. A category with no positive examples scores 0 for every text.
    """
    label_array = F.array(*(F.max(F.col(name).cast("int")) for name in categories))
    labelled = labels.groupBy(F.col(id_col).alias("id")).agg(label_array.alias("flags"))
    texts = docs.select(F.col(id_col).alias("id"), utf8_bytes(text_col).alias("text"))
    term_vectors, label_rows, weights = _draw_sample(
        texts, labelled, max_rows, max_terms
    )
    targets = np.array(label_rows, float).reshape(-1, len(categories))
    matrix = TermMatrix.of(term_vectors or [np.zeros(0, ENTRY_DTYPE)])
    # Near-duplicates usually share their minimum term hash, which keeps them in the same fold.
    fold_ids = np.array([terms["term"][0] % folds for terms in term_vectors], int)
    prev_scores, models = np.zeros((len(term_vectors), 0)), {}
    for name, target in zip(categories, targets.T, strict=True):
        row_weights, target = weights * ~np.isnan(target), np.nan_to_num(target)
        models[name] = fit_logistic(matrix, prev_scores, target, row_weights, penalty)
        if len(models) < len(categories):
            fold_models = [
                fit_logistic(
                    matrix,
                    prev_scores,
                    target,
                    row_weights * (fold_ids != fold),
                    penalty,
                )
                for fold in range(folds)
            ]
            rows = zip(fold_ids, term_vectors, prev_scores, strict=True)
            out_of_fold = [
                fold_models[fold].probability(terms, scores)
                for fold, terms, scores in rows
            ]
            prev_scores = np.column_stack([prev_scores, out_of_fold])
    return ToxicityChain(models)


def _extract_term_features(text: bytes) -> np.ndarray:
    """Return a sparse vector of hashed words and word prefixes, which approximate stems.

    Values are log-scaled term frequencies with mild document length normalization.
    """
    counts = Counter(tokenize_words(text))
    chars = (
        np.array(list(counts), f"U{LONGEST_STEM}")
        .view(np.uint32)
        .reshape(-1, LONGEST_STEM)
    )
    powers = np.cumprod(np.full(LONGEST_STEM, HASH_BASE, np.uint64))
    is_stem = (chars > 0) & (np.arange(LONGEST_STEM) >= SHORTEST_STEM - 1)
    hashes = np.append(hash_values(counts), np.cumsum(chars * powers, axis=1)[is_stem])
    freqs = np.fromiter(counts.values(), int, len(counts))
    terms, term_idx = np.unique(hashes >> 32, return_inverse=True)
    term_freqs = np.bincount(
        term_idx, np.append(freqs, np.repeat(freqs, is_stem.sum(axis=1)))
    )
    features = np.empty(len(terms), ENTRY_DTYPE)
    features["term"] = terms
    features["value"] = (
        np.log1p(term_freqs) / (0.25 + freqs.sum() / TYPICAL_WORDS) ** 0.25
    )
    return features


def _draw_sample(
    texts: DataFrame, labelled: DataFrame, max_rows: int, max_terms: int
) -> tuple[list[np.ndarray], list[tuple], np.ndarray]:
    """Draw a sample stratified by labels and return its term vectors, labels and weights."""
    with short_lived_scratch():
        labelled = pin(
            labelled.filter(F.exists("flags", F.isnotnull)).join(texts, "id", "semi")
        )
        # Each category has at most three values (0, 1, null), which bounds the broadcast size.
        strata = F.broadcast(labelled.groupBy("flags").agg(F.count("*").alias("size")))
        sort_key = (F.xxhash64("id") / 2.0**64 + 0.5) * F.col("size")
        ordered = (
            labelled.join(strata, "flags").withColumn("turn", sort_key).orderBy("turn")
        )
        selected = F.broadcast(ordered.limit(max_rows))
        terms = rowwise_udf(
            lambda text: _extract_term_features(text).tobytes(), pa.binary()
        )("text")
        sample = pin(texts.join(selected, "id").withColumn("terms", terms).drop("text"))
        if not sample.groupBy("id").count().filter("count > 1").isEmpty():
            sample = pin(sample.distinct())
        is_sampled = (F.col("turn") <= _find_sample_cutoff(sample, max_terms)) & (
            F.length("terms") > 0
        )
        table = (
            sample.filter(is_sampled).select("turn", "terms", "flags", "size").toArrow()
        )
    sorted_rows = sorted(iter_rows(table.to_batches()), key=itemgetter(0, 1))
    rows = [(terms, tuple(labels), size) for _, terms, labels, size in sorted_rows]
    label_rows = [labels for _, labels, _ in rows]
    sample_counts = Counter(label_rows)
    weights = np.array([size / sample_counts[labels] for _, labels, size in rows])
    term_vectors = [np.frombuffer(terms, ENTRY_DTYPE) for terms, _, _ in rows]
    return term_vectors, label_rows, weights * len(rows) / max(weights.sum(), 1)


def _find_sample_cutoff(sample: DataFrame, max_terms: int) -> float:
    cutoff, total_terms = -1.0, 0
    for sort_key, n_bytes in sorted(
        sample.groupBy("turn").agg(F.sum(F.length("terms"))).collect()
    ):
        total_terms += n_bytes // ENTRY_DTYPE.itemsize
        if total_terms > max_terms:
            break
        cutoff = sort_key
    return cutoff
