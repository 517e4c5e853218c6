"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest

from pagejury.plans import get_named_queries
from tests.helpers import get_physical_plan, get_test_data_dir

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark):
    return lambda name: get_physical_plan(
        get_named_queries()[name](spark, get_test_data_dir("sf0.001"))
    )


def test_top_targets_avoids_global_sort_and_prunes_scans(plan_of):
    plan = plan_of("top_targets")
    assert (
        "TakeOrderedAndProject(limit=10000" in plan and "partial_sum(view_count" in plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*(In|EqualTo)\(cl_target_id", plan)
    assert "view_sequence" not in plan and "page_title" not in plan


@pytest.mark.parametrize(
    ("name", "parser"),
    [("model_consensus", "from_json("), ("last_revision", "from_xml(")],
)
def test_value_is_parsed_once(plan_of, name, parser):
    assert plan_of(name).count(parser) == 1


@pytest.mark.parametrize(
    "name",
    ["exemplar_agreement", "model_agreement", "target_view_trends", "target_coverage"],
)
def test_plan_has_no_cartesian_products_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|EvalPython|MapIn", plan_of(name))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("target_coverage", "(?:logprobs|reply_id)"),
        ("reconcile_tokens_with_verdicts", "kind"),
    ],
)
def test_lookup_scans_fact_table_once(plan_of, name, column):
    assert len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", plan_of(name))) == 1
