"""Nearest-centroid language identification with several centroids per language.

Each text is represented as a unit-length TF-IDF vector over the hashed byte n-grams of its words.
The vectors of each language are clustered, so that lists, all-caps text or mixed text get their
own centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagejury.llm.clustering import k_means, normalize_rows
from pagejury.llm.frames import rowwise_udf, utf8_bytes, with_struct_fields
from pagejury.llm.words import normalize_text

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS

# Fibonacci hashing: 2**32 divided by the golden ratio spreads n-grams across the features.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATCH_TYPE = pa.struct({"nearest_lang": pa.string(), "lang_score": pa.float64()})
_VECTOR_TYPE = pa.struct({"features": pa.binary(), "weights": pa.binary()})


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier with one ``centroids`` column per entry of ``languages``.

    ``radii`` holds the maximum cosine distance at which a text is assigned to each language.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: dict[str, float] = field(default_factory=dict)

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``nearest_lang``, its cosine similarity ``lang_score``, and ``language``.

        ``language`` is the nearest language if the text is within its radius, otherwise ``und``.
        If the text is null or has no letters, or the model is empty, both language columns are
        ``und`` and the score is 0. Texts are not truncated and rows are classified independently.
        Ties are broken by language name.
        """
        radii = F.create_map(
            *(F.lit(part) for entry in self.radii.items() for part in entry)
        )
        radius = F.try_element_at(
            radii.cast("map<string,double>"), F.col("nearest_lang")
        )
        accepted_lang = F.when(1 - F.col("lang_score") <= radius, F.col("nearest_lang"))
        scored = with_struct_fields(docs, self.nearest(utf8_bytes(text_col)))
        return scored.withColumn("language", accepted_lang.otherwise(UNDETERMINED))

    def nearest(self, text: Column) -> Column:
        """Return a struct of ``nearest_lang`` and ``lang_score`` for a binary text column."""
        return rowwise_udf(self._nearest, _MATCH_TYPE)(text)

    def _nearest(self, text: bytes) -> tuple[str, float]:
        if not self.languages or not any(
            map(str.isalpha, text.decode(errors="ignore"))
        ):
            return UNDETERMINED, 0.0
        features, weights = _tfidf_vector(text, self.idf)
        similarities = weights @ self.centroids.take(features, axis=0)
        return self.languages[similarities.argmax()], min(
            float(similarities.max()), 1.0
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    radius_quantile: float = 0.995,
) -> LanguageModel:
    """Fit a model on the labelled rows that contain a letter; duplicate rows count each time.

    Each language's centroids are fitted on at most ``sample_per_language`` of its texts. Document
    frequencies and radii are computed from all training rows. A language's radius is the
    ``radius_quantile`` quantile of the cosine distances of the texts nearest to it.
    """
    is_valid = F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")
    examples = (
        docs.filter(is_valid)
        .select(lang_col, utf8_bytes(text_col))
        .toDF("lang", "text")
    )
    lang_counts = (
        examples.groupBy("lang")
        .agg(F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts"))
        .collect()
    )
    if not lang_counts:
        return LanguageModel(np.zeros(FEATURES), [], np.zeros((FEATURES, 0)))
    idf = _compute_idf(examples, sum(row.rows for row in lang_counts))
    # Oversample slightly so that nearly every language reaches its target sample size.
    fractions = {
        row.lang: (1.2 * sample_per_language + 20) / row.texts for row in lang_counts
    }
    centroids = (
        _sample_vectors(examples, fractions, idf)
        .groupBy("lang")
        .applyInArrow(
            lambda sample: _fit_centroids(
                sample, sample_per_language, centroids_per_language
            ),
            "lang string, centroid binary",
        )
    )
    languages, vectors = zip(*sorted(centroids.collect()))
    matrix = np.column_stack([np.frombuffer(vector, np.float32) for vector in vectors])
    model = LanguageModel(idf, list(languages), matrix)
    radii = (
        examples.select(model.nearest(F.col("text")).alias("match"))
        .groupBy("match.nearest_lang")
        .agg(F.percentile_approx(1 - F.col("match.lang_score"), radius_quantile))
    )
    return replace(model, radii=dict(radii.collect()))


def _ngram_counts(text: bytes) -> np.ndarray:
    padded = np.frombuffer(f" {normalize_text(text)} ".encode(), np.uint8)
    in_word = padded != ord(" ")
    unigrams = padded.compress(np.append(True, in_word[1:] | in_word[:-1])).astype(
        np.uint32
    )
    ngrams = [unigrams]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | unigrams[length:])
    return np.bincount(
        np.concatenate(ngrams) * _HASH_MULTIPLIER >> (32 - FEATURE_BITS),
        minlength=FEATURES,
    )


def _tfidf_vector(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and normalized TF-IDF weights of a text.

    Square-root scaling damps frequent n-grams and, unlike log scaling, has the same effect at any
    text length.
    """
    counts = _ngram_counts(text)
    features = np.flatnonzero(counts > 0)
    return features, normalize_rows(
        np.sqrt(counts[features], dtype=np.float32) * idf[features]
    )


def _compute_idf(examples: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(FEATURES, np.int32)
        for batch in batches:
            for text in batch["text"]:
                doc_freqs += _ngram_counts(text.as_py()) > 0
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "holders": doc_freqs[features]})

    partial_counts = examples.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, holders int"
    )
    features, sums = partial_counts.groupBy("feature").sum("holders").toArrow().columns
    doc_freqs = np.bincount(features.to_numpy(), sums.to_numpy(), FEATURES)
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_vectors(
    examples: DataFrame, fractions: dict[str, float], idf: np.ndarray
) -> DataFrame:
    """Return sparse vectors for a sample of distinct texts, stratified by language.

    ``draw`` is a pseudorandom value derived from the hash of the text.
    """

    def serialize_vector(text: bytes) -> tuple[bytes, bytes]:
        features, weights = _tfidf_vector(text, idf)
        return features.astype(np.uint16).tobytes(), weights.tobytes()

    fraction = F.create_map(
        *(F.lit(part) for entry in fractions.items() for part in entry)
    )[F.col("lang")]
    hashed = examples.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    vector = rowwise_udf(serialize_vector, _VECTOR_TYPE)("text").alias("vector")
    vectors = hashed.filter(F.col("draw") <= fraction).select("lang", "draw", vector)
    return vectors.dropDuplicates(["lang", "draw"])


def _fit_centroids(sample: pa.Table, max_samples: int, n_clusters: int) -> pa.Table:
    vectors = sample.sort_by("draw")["vector"][:max_samples].to_pylist()
    points = np.zeros((len(vectors), FEATURES), np.float32)
    for point, vector in zip(points, vectors):
        features = np.frombuffer(vector["features"], np.uint16)
        point[features] = np.frombuffer(vector["weights"], np.float32)
    centroids = [
        centroid.tobytes() for centroid in k_means(points, n_clusters, spherical=True)
    ]
    return pa.table(
        {"lang": pa.repeat(sample["lang"][0], len(centroids)), "centroid": centroids}
    )
