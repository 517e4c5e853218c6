"""Tests for source targets against a reference allocation, and systematic sampling guarantees."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from pagejury.llm.mixing import SourceMixture, cycling_weights, fixed_weights
from tests.helpers import assert_rows_equal, get_physical_plan, rows
from tests.llm.corpus import (
    assert_preserves_other_columns,
    documents,
    with_clashing_columns,
)

ROWS_PER_SOURCE = {
    "Z": 900,
    "a": 3,
    "b": 25,
    "silent": 0,
    "é": 200,
    "￿": 60,
    "😀": 300,
    None: 100,
}


def compute_expected_allocation(sizes, weights, budget, max_epochs):
    targets, remaining = {}, dict(weights)
    while remaining:
        budget_per_weight = (budget - sum(targets.values())) / sum(remaining.values())
        capped = [
            source
            for source, weight in remaining.items()
            if weight * budget_per_weight > max_epochs * sizes[source]
        ]
        for source in capped or list(remaining):
            targets[source] = min(
                remaining.pop(source) * budget_per_weight, max_epochs * sizes[source]
            )
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = [
        source for source, count in ROWS_PER_SOURCE.items() for _ in range(count)
    ]
    records = [
        (id_, "w\xa0w\t" * rng.randint(1, 80), None, source)
        for id_, source in enumerate(sources)
    ]
    records += [
        (-1, None, None, "silent"),
        (-2, " \n", None, "b"),
        (-3, "w " * 50_000, None, "Z"),
    ]
    return documents(spark, records)


@pytest.mark.parametrize("share", [0.1, 1.0, 5.0])
def test_sampled_source_sizes_approximate_targets(docs, as_if_large, share):
    plan = SourceMixture(cycling_weights([1, 2, 3]), share).plan(docs)
    assert not any(
        node in get_physical_plan(plan) for node in ("Python", "InArrow", "InPandas")
    )
    by_source = defaultdict(list)
    for row in plan.collect():
        by_source[row.source].append(row)
    sizes = {
        source: sum(len((r.text or "").encode().split()) for r in source_rows)
        for source, source_rows in by_source.items()
    }
    weights = {source: 1 + i % 3 for i, source in enumerate(ROWS_PER_SOURCE)}
    for source, target in compute_expected_allocation(
        sizes, weights, share * sum(sizes.values()), 3
    ).items():
        source_rows, rate = by_source[source], target / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source] and math.isclose(row.target, target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) <= 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    weights = fixed_weights({"Z": 0.1, "é": 0.7, "b": 0}, default=0.2)
    copies = dict(
        rows(SourceMixture(weights).plan(docs).where("copies > 0"), "doc_id", "copies")
    )
    mixed = SourceMixture(weights).apply(docs.repartition(7))
    assert mixed.columns == docs.columns and mixed.where("source = 'b'").isEmpty()
    assert Counter(id_ for (id_,) in rows(mixed, "doc_id")) == copies
    assert rows(SourceMixture(weights, seed=1).apply(docs), "doc_id") != rows(
        mixed, "doc_id"
    )


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark):
    records = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d e f"), (2, None)]
    docs = with_clashing_columns(documents(spark, records))
    mixed = SourceMixture(cycling_weights([1]), share=2).apply(docs)
    assert_rows_equal(mixed.select("doc_id", "text"), records * 2)
    assert_preserves_other_columns(mixed)


def test_empty_input_returns_no_rows(spark):
    assert rows(SourceMixture(cycling_weights([1, 2])).plan(documents(spark, []))) == []
