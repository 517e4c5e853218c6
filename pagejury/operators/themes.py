"""Cluster the rationales of flagged verdicts into themes using topic modeling."""

from __future__ import annotations

import json
from string import ascii_lowercase

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, Normalizer, StopWordsRemover
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagejury.functions.text import tokenize_words
from pagejury.functions.verdicts import dimension_label
from pagejury.operators.ranking import get_latest_per_key, get_top_n_per_group
from pagejury.operators.skew import skew_join
from pagejury.operators.verdicts import flagged
from pagejury.scratch import pin, short_lived_scratch

# Number of feature hashing buckets used for the initial theme assignment.
_SKETCH_BUCKETS = 1024
_NMF_ITERATIONS = 100


def build_theme_report(
    verdicts: DataFrame, themes: int = 8, terms_per_theme: int = 5
) -> DataFrame:
    """Report the top terms, verdict count, share and an example per dimension and theme.

    Themes are shared across dimensions so that dimensions can be compared. There is no minimum
    term frequency. Rationales that match no theme get theme 0, so every flagged verdict is counted.
    """
    stop_words = " ".join(
        [*StopWordsRemover.loadDefaultStopWords("english"), *ascii_lowercase]
    )
    terms = F.array_except(
        tokenize_words(F.coalesce("rationale", F.lit(""))),
        tokenize_words(F.lit(stop_words)),
    )
    columns = dimension_label().alias("dimension"), "rationale", terms.alias("terms")
    with short_lived_scratch() as pin_result:
        rationales = pin(flagged(verdicts).select(*columns))
        initial_cols = {
            "theme": _assign_initial_theme(rationales, themes),
            "row": F.monotonically_increasing_id(),
        }
        assignments = pin_result(
            _assign_nearest_theme(pin(rationales.withColumns(initial_cols)))
        )

    shortest_rationale = F.min_by(
        "rationale", F.struct(F.length("rationale"), "rationale")
    )
    theme_stats = assignments.groupBy("dimension", "theme").agg(
        F.count("*").alias("verdict_count"), shortest_rationale.alias("example")
    )
    share = F.col("verdict_count") / F.sum("verdict_count").over(
        Window.partitionBy("dimension")
    )
    return theme_stats.join(
        _get_top_terms(assignments, terms_per_theme), "theme", "left"
    ).select(
        "dimension",
        "theme",
        F.coalesce("top_terms", F.array()).alias("top_terms"),
        "verdict_count",
        share.alias("share"),
        "example",
    )


def _assign_nearest_theme(assignments: DataFrame) -> DataFrame:
    """Reassign each rationale to its highest-scoring theme, using L2-normalized term counts."""
    occurrences = assignments.select("row", "theme", F.explode("terms").alias("term"))
    term_counts = pin(occurrences.filter("theme > 0").groupBy("theme", "term").count())
    norms = term_counts.groupBy("theme").agg(
        F.sqrt(F.sum(F.pow("count", 2))).alias("length")
    )
    weights = term_counts.join(F.broadcast(norms), "theme")
    matches = skew_join(
        occurrences.drop("theme"), weights, ["term"], spread_by="row"
    ).groupBy("row", "theme")
    scores = matches.agg(F.sum(F.col("count") / F.col("length")).alias("score"))
    best_themes = get_latest_per_key(scores, ["row"], ["score", "theme"])
    return assignments.drop("theme").join(best_themes, "row", "left").fillna(0, "theme")


def _assign_initial_theme(rationales: DataFrame, num_themes: int) -> Column:
    """Return a column with each rationale's initial theme, based on hashed term co-occurrence."""
    if rationales.filter("size(terms) > 0").isEmpty():
        return F.lit(0)
    buckets = F.expr(
        f"transform(terms, term -> int(pmod(xxhash64(term), {_SKETCH_BUCKETS})))"
    )
    vocabulary = [str(bucket) for bucket in range(_SKETCH_BUCKETS)]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "buckets", "counts")
    vectorized = vectorizer.transform(
        rationales.select(buckets.cast("array<string>").alias("buckets"))
    )
    normalized = Normalizer(inputCol="counts", outputCol="unit").transform(vectorized)
    vectors = MLUtils.convertVectorColumnsFromML(normalized.select("unit"))
    profiles = _build_word_profiles(
        RowMatrix(vectors).computeGramianMatrix().toArray(), num_themes
    )

    weights = F.from_json(
        F.lit(json.dumps(profiles.T.tolist())), "array<array<double>>"
    )
    scores = F.aggregate(
        F.transform(buckets, lambda bucket: weights[bucket]),
        F.array_repeat(F.lit(0.0), len(profiles)),
        lambda acc, term_weights: F.zip_with(
            acc, term_weights, lambda total, weight: total + weight
        ),
    )
    # Prepend a zero score for theme 0, which is selected only if no other score is positive.
    scores = F.array_prepend(scores, 0.0)
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def _build_word_profiles(cooccurrence: np.ndarray, num_themes: int) -> np.ndarray:
    """Build one unit vector per theme from the co-occurrences of its anchor word.

    Anchors are selected greedily to best explain the residual left by earlier anchors. Unlike
    k-means, this has no random initialization that could lead to a poor result.
    """
    residual, profiles = cooccurrence.copy(), []
    while (
        len(profiles) < num_themes
        and (candidates := np.flatnonzero(residual.diagonal() > 1e-4)).size
    ):
        gains = (residual[candidates] ** 2).sum(axis=1) / residual.diagonal()[
            candidates
        ]
        anchor = candidates[gains.argmax()]
        profiles.append(cooccurrence[anchor] / np.linalg.norm(cooccurrence[anchor]))
        anchor_row = residual[anchor]
        residual = residual - np.outer(anchor_row, anchor_row) / anchor_row[anchor]
    return _refine_profiles_with_nmf(np.array(profiles), cooccurrence)


def _refine_profiles_with_nmf(
    profiles: np.ndarray, cooccurrence: np.ndarray
) -> np.ndarray:
    """Separate themes that share an anchor's bucket using non-negative matrix factorization."""
    factors = profiles * np.sqrt(cooccurrence.trace() / len(profiles))
    for _ in range(_NMF_ITERATIONS):
        factors *= 0.5 + 0.5 * (factors @ cooccurrence) / (
            factors @ factors.T @ factors + 1e-12
        )
    return factors / (np.linalg.norm(factors, axis=1, keepdims=True) + 1e-12)


def _get_top_terms(assignments: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` terms that are frequent in each theme and rare in the others."""
    term_counts = (
        assignments.select("theme", F.explode("terms").alias("term"))
        .groupBy("theme", "term")
        .count()
    )
    theme_share = F.col("count") / F.sum("count").over(Window.partitionBy("term"))
    scored = term_counts.withColumn("score", F.col("count") * theme_share)
    top_terms = get_top_n_per_group(
        scored, ["theme"], [F.desc("score"), "term"], n, "place"
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))
    return top_terms.groupBy("theme").agg(sorted_terms["term"].alias("top_terms"))
