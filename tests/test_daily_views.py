"""Tests that daily view aggregation bounds partition sizes without changing the totals."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from pagejury.operators.traffic import find_peak_days, compute_daily_views
from tests.helpers import assert_rows_equal, create_df, get_physical_plan, rows

PAGEVIEW_LINE_SCHEMA = "page_id bigint, ds date, view_sequence string"
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def test_partition_size_stays_bounded_as_input_grows(spark):
    base_count = 100 * spark.sparkContext.defaultParallelism
    for count in (base_count, 4 * base_count):
        lines = create_df(
            spark,
            PAGEVIEW_LINE_SCHEMA,
            [(page_id, JANUARY, "A1") for page_id in range(count)],
        )
        partition_counts = (
            compute_daily_views(lines, lines_per_task=100)
            .groupBy(F.spark_partition_id())
            .count()
        )
        sizes = [size for (size,) in rows(partition_counts, "count")]
        assert sum(sizes) == count and max(sizes) < 150


def test_salted_repartition_precedes_aggregation(spark):
    lines = create_df(spark, PAGEVIEW_LINE_SCHEMA, [(1, JANUARY, "A1")])
    plan_nodes = get_physical_plan(
        find_peak_days(compute_daily_views(lines))
    ).splitlines()
    first_node = [
        node for node in plan_nodes if "Exchange" in node or "Aggregate" in node
    ][-1]
    assert "Exchange" in first_node and "part#" in first_node


@pytest.mark.parametrize("partitions", [1, 5])
def test_page_views_are_summed_across_input_partitions(spark, partitions):
    records = [(1, JANUARY, "B1_1")] * 40 + [
        (1, JANUARY, "A39"),
        (1, FEBRUARY, "A20A20]99"),
    ]
    # The malformed sequence is synthetic test data.
    records += [(2, FEBRUARY, sequence) for sequence in ("\\999999999999", "A5x", None)]
    records += [(3, JANUARY, "A0"), (4, FEBRUARY, "_7")]
    lines = create_df(spark, PAGEVIEW_LINE_SCHEMA, records).repartition(partitions)
    assert_rows_equal(
        find_peak_days(compute_daily_views(lines, lines_per_task=4)),
        [
            (1, 159, 4, date(2025, 1, 2), 40),
            (2, 10**12 - 1, 1, date(2025, 2, 28), 10**12 - 1),
        ],
    )
