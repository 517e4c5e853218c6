"""Tests for category name decoding and category graph traversal."""

from __future__ import annotations

from pagejury.operators.categories import descendants
from pagejury.plans.inputs_sql import MEMBERS
from pagejury.plans.targets import category_members
from tests.helpers import assert_rows_equal, create_df, fetch_sql_rows


def test_category_members_decodes_category_names(spark, any_tables):
    statement = (
        f"WITH {MEMBERS} SELECT lt_id, page_id, lt_title, title FROM memberships"
    )
    expected = [
        (lt_id, page_id, name.decode(errors="replace"), title)
        for lt_id, page_id, name, title in fetch_sql_rows(any_tables, statement)
    ]
    assert_rows_equal(category_members(spark, any_tables), expected)


def test_descendants_handles_deep_graph_with_cycles_and_multiple_paths(spark):
    chain = [(f"c{level}", f"c{level + 1}") for level in range(9)]
    extra_edges = [
        ("c9", "c0"),
        ("c4", "c4"),
        ("c7", "c2"),
        ("c0", "B"),
        ("B", "c2"),
        ("x", "c1"),
    ]
    edges = create_df(spark, "parent string, category string", chain + extra_edges)
    expected = [("c0", 0, None), ("B", 1, "c0"), ("c1", 1, "c0"), ("c2", 2, "B")]
    expected += [(f"c{level}", level, f"c{level - 1}") for level in range(3, 10)]
    assert_rows_equal(descendants(edges, "c0"), expected)
