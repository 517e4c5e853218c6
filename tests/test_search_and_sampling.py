"""Tests for verdict search and sampling."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from pagejury import schemas
from pagejury.operators.search import search_titles_batch, search_titles
from pagejury.plans import verdicts
from pagejury.plans.inputs_sql import STATUS
from pagejury.plans.verdicts_sql import PUBLIC_COLUMNS
from tests.helpers import assert_rows_equal, create_df, rows, fetch_sql_rows, verdict

TITLES = ["Ada", "adam", "Nada", "a_d", "a%", "a\\b", "Éda", "🎻d", "\nd", ""]


@pytest.fixture(scope="module")
def stored(spark):
    records = [
        verdict(title, dimension=None if title == "adam" else "honesty")
        for title in TITLES
    ]
    return create_df(spark, schemas.VERDICTS, records)


@pytest.mark.parametrize(
    ("term", "settings", "found"),
    [
        ("AD", {}, {"Ada", "adam"}),
        ("ad", {"dimension": "honesty"}, {"Ada"}),
        ("", {}, set()),
        ("é", {}, {"Éda"}),
        ("🎻_", {}, {"🎻d"}),
        ("_d", {}, {"Ada", "adam", "Éda", "🎻d", "\nd"}),
        ("%da", {}, {"Ada", "adam", "Nada", "Éda"}),
        ("a\\_", {}, {"a_d"}),
        ("\\N", {}, {"Nada"}),
        ("a\\\\", {}, {"a\\b"}),
        ("a\\", {}, {"a\\b"}),
        ("a%", {"literal": True}, {"a%"}),
        ("a\\b", {"literal": True}, {"a\\b"}),
    ],
)
def test_search(stored, term, settings, found):
    assert {
        title for (title,) in rows(search_titles(stored, term, **settings), "title")
    } == found


def test_batch_search_returns_prefix_matches_for_each_term(spark, stored, as_if_large):
    terms = ["a", "a", "AD", "adam", "adams", "a_", "a\\", "🎻", "", "%"]
    terms_df = create_df(spark, "term string", [(term,) for term in [*terms, None]])
    expected = [
        (term, title)
        for term in set(terms) - {""}
        for title in TITLES
        if title.lower().startswith(term.lower())
    ]
    assert_rows_equal(
        search_titles_batch(stored, terms_df).select("term", "title"), expected
    )


def test_search_results_include_json(spark, any_tables):
    public_rows = fetch_sql_rows(any_tables, f"SELECT {PUBLIC_COLUMNS} FROM verdicts")
    actual = rows(verdicts.search_verdicts(spark, any_tables, "m_R"))
    expected = [row for row in public_rows if re.match("m.r", row[1].lower())]
    assert_rows_equal([row[:-1] for row in actual], expected)
    for *values, json_text in actual:
        assert json.loads(json_text) == dict(
            zip(schemas.PUBLIC_VERDICTS.columns, values)
        )


def test_samples_one_flagged_verdict_per_dimension(spark, any_tables):
    statement = f"SELECT {PUBLIC_COLUMNS} FROM verdicts WHERE canceled AND dimension IS NOT NULL"
    candidates = fetch_sql_rows(any_tables, statement)
    sampled_rows = rows(verdicts.random_flagged_verdict(spark, any_tables))
    assert all(row[:-1] in candidates for row in sampled_rows)
    assert_rows_equal(
        [row[-2:] for row in sampled_rows],
        list(Counter(row[-1] for row in candidates).items()),
    )
    honesty_rows = rows(
        verdicts.random_flagged_verdict(spark, any_tables, dimension="honesty")
    )
    assert honesty_rows == [row for row in sampled_rows if row[-2] == "honesty"]


def test_review_sample_is_stratified_with_equal_allocation(spark, any_tables):
    candidates = fetch_sql_rows(
        any_tables,
        f"""SELECT coalesce(dimension, 'unknown'), {STATUS}, id, title
            FROM verdicts ANTI JOIN exemplars USING (title)""",
    )
    sample_df = verdicts.verdict_review_sample(spark, any_tables, per_stratum=5)
    sampled_rows = rows(sample_df, "dimension", "status", "id", "title")
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        candidates
    )
    expected = [
        (*stratum, sample_index + 1, size, size / min(size, 5))
        for stratum, size in Counter(row[:2] for row in candidates).items()
        for sample_index in range(min(size, 5))
    ]
    assert_rows_equal(sample_df.drop("id", "title"), expected)
