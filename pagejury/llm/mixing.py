"""Resample sources to target weights by systematic sampling, using only DataFrame operations.

All documents in a source have the same expected number of copies. The running sum of these values,
shifted by one random offset per source, assigns each document an interval, and the document is
sampled once for every integer in that interval. Documents are sorted by size, so a source's sampled
word count differs from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.llm.frames import row_key, unique_column_name, join_results
from pagejury.operators.ordering import OrderedGroups, with_row_number
from pagejury.operators.skew import skew_join
from pagejury.scratch import pin, short_lived_scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Expected copy counts are fixed-point, so their sums do not depend on the order of addition.
_UNITS_PER_COPY = 10**12

Weights = Callable[[DataFrame], DataFrame]
"""A function that adds a ``weight`` column to a DataFrame with one row per ``source``."""


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources, including null, get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(F.lit(part) for entry in weights.items() for part in entry)
        )
        weight = F.try_element_at(
            weight_map.cast("map<string,double>"), F.col("source")
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(default)))

    return add_weights


def cycling_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.isnull("source"))
        ranked = with_row_number(flagged, [], ["unnamed", "source"], "place")
        weight_index = ((F.col("place") - 1) % len(cycle)).cast("int")
        return ranked.withColumn("weight", F.array(*map(F.lit, cycle))[weight_index])

    return add_weights


@dataclass(frozen=True)
class SourceMixture:
    """Allocates ``share`` of the total word count across sources in proportion to ``weights``.

    Each source is capped at ``max_epochs`` repetitions, and any shortfall is redistributed to the
    other sources by weight. Null is treated as a regular source, and a null text has zero words.
    Sources with no words or zero weight are not sampled. Rows with the same id, source and text
    get the same number of copies; ids may be null. The result is deterministic for a given
    ``seed``, regardless of partitioning.
    """

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    source_col: str = "source"
    text_col: str = "text"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Add ``size`` (in words), the per-source ``source_size`` and ``target``, and ``copies``."""
        names = ("size", "source_size", "target", "copies")
        return self._decide(docs, {name: name for name in names})

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the resampled documents, with one row per sampled copy."""
        copies = unique_column_name(docs, "copies")
        repeats = F.explode(F.array_repeat(F.lit(0), F.col(copies)))
        return (
            self._decide(docs, {copies: "copies"})
            .withColumn(copies, repeats)
            .drop(copies)
        )

    def _decide(self, docs: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        key = row_key(self.id_col, self.source_col, self.text_col)
        size = F.zeroifnull(F.regexp_count(self.text_col, F.lit(WORD_PATTERN))).cast(
            "bigint"
        )
        # Wrap the source in a struct to get a null-safe join key.
        source_key = F.struct(F.col(self.source_col).alias("source"))
        doc_sizes = docs.select(
            key.alias("key"), source_key.alias("origin"), size.alias("size")
        )
        with short_lived_scratch() as keep:
            doc_stats = pin(doc_sizes.groupBy("key", "origin", "size").count())
            plan = keep(self._sample(doc_stats, pin(self._targets(doc_stats))))
        return join_results(
            docs,
            key,
            plan,
            lambda row: {name: row[field] for name, field in columns.items()},
        )

    def _targets(self, doc_stats: DataFrame) -> DataFrame:
        """Compute each source's target word count by water-filling.

        Each source gets ``level`` words per unit of weight, up to its cap. Sources saturate in
        order of cap / weight. Assuming the wrong number of saturated sources underestimates the
        level, so the correct level is the maximum over all candidates.
        """
        sources = doc_stats.groupBy("origin").agg(
            F.sum("count").alias("count"),
            F.sum(F.expr("size * count")).alias("source_size"),
        )
        sources = self.weights(
            pin(sources.withColumn("source", F.col("origin.source")))
        )
        sources = pin(sources.withColumn("cap", F.col("source_size") * self.max_epochs))
        total_words, total_weight = sources.agg(
            F.sum("source_size"), F.sum("weight")
        ).first()
        budget = self.share * (total_words or 0)
        weighted = sources.filter("weight > 0").withColumn(
            "fills_at", F.expr("cap / weight")
        )
        cumulative = OrderedGroups.of(weighted, [], ["fills_at"]).with_running_sums(
            full_words=F.col("cap"), full_weight=F.col("weight")
        )
        levels = F.try_divide(
            budget - F.col("full_words"), F.lit(total_weight) - F.col("full_weight")
        )
        max_level = (
            cumulative.rows.filter(F.col("full_words") <= budget)
            .agg(F.max(levels))
            .first()[0]
        )
        level = max(budget / total_weight, max_level or 0.0) if total_weight else 0.0
        target = F.least(F.col("cap").cast("double"), F.col("weight") * level)
        return sources.select("origin", "count", "source_size", target.alias("target"))

    def _sample(self, doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
        sampling_rate = F.zeroifnull(F.try_divide("target", "source_size"))
        joined = skew_join(
            doc_stats, targets.drop("count"), ["origin"], "key", key_counts=targets
        )
        joined = joined.withColumns(
            {
                "expected": F.round(sampling_rate * _UNITS_PER_COPY).cast(
                    "decimal(18,0)"
                ),
                "draw": F.xxhash64(F.lit(self.seed), "key"),
            }
        )
        ordered = OrderedGroups.of(joined, ["origin"], ["size", "draw", "key"])
        offset = F.pmod(F.xxhash64(F.lit(self.seed), "origin"), F.lit(_UNITS_PER_COPY))
        copies_expr = (
            f"end div {_UNITS_PER_COPY} - (end - expected) div {_UNITS_PER_COPY}"
        )
        return (
            ordered.with_running_sums(covered=F.col("expected"))
            .rows.withColumn("end", F.col("covered") + offset)
            .selectExpr(
                "key", "size", "source_size", "target", f"int({copies_expr}) AS copies"
            )
        )
