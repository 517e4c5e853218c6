"""Test that the load audit shuffles each line once and that key skew does not affect its counts."""

from __future__ import annotations

from datetime import date

import pytest

from pagejury import schemas
from pagejury.operators.views import build_load_audit
from tests.helpers import assert_rows_equal, create_df, rows, measure_shuffle_row_counts

pytestmark = pytest.mark.usefixtures("as_if_large")

JANUARY_FILE = "pageviews-202501-user.bz2"
LINE_COUNT = 4000
DISTINCT_PAGE_IDS = range(100, 100 + LINE_COUNT)
SKEWED_PAGE_IDS = [1, 2, 9, None] * (LINE_COUNT // 4)


def line(page_id, **fields):
    return {
        "file_name": JANUARY_FILE,
        "project": "en",
        "page_title": "Title",
        "page_id": page_id,
        "access_method": "desktop",
        "view_count": 1,
        "view_sequence": "A1",
        **fields,
    }


def audit(spark, lines, known=(1, 2)):
    pages_df = create_df(
        spark, schemas.WIKI_PAGE, [{"page_id": page_id} for page_id in known]
    )
    return build_load_audit(create_df(spark, schemas.PAGEVIEW_LINES, lines), pages_df)


def test_unskewed_lines_are_shuffled_once(spark):
    shuffle_counts = measure_shuffle_row_counts(
        audit(spark, map(line, DISTINCT_PAGE_IDS))
    )
    assert LINE_COUNT <= sum(shuffle_counts) < 1.1 * LINE_COUNT


@pytest.mark.parametrize("page_id", [1, None])
def test_hot_key_duplicates_are_aggregated_before_shuffle(spark, page_id):
    assert (
        0
        < max(measure_shuffle_row_counts(audit(spark, [line(page_id)] * LINE_COUNT)))
        < 0.1 * LINE_COUNT
    )


@pytest.mark.parametrize(
    "others", [DISTINCT_PAGE_IDS, SKEWED_PAGE_IDS], ids=["ordinary", "busy"]
)
def test_edge_case_counts_are_unaffected_by_skew(spark, others):
    null_fields = dict(
        page_title=None, access_method=None, view_count=None, view_sequence=None
    )
    duplicate_lines = [
        line(1),
        line(1, **null_fields),
        line(None),
        line(9, view_count=2**40),
    ]
    unique_lines = [
        *(line(1, **{field: None}) for field in null_fields),
        line(1, page_title=""),
        line(1, page_title="null"),
        line(1, project="EN", view_count=None),
        line(1, file_name="notes.txt", view_count=5),
        line(None, file_name="notes.txt"),
        line(1, file_name=None, project=None),
        line(2, project="listed twice"),
    ]
    filler = [line(page_id, project="other") for page_id in others]
    audit_df = audit(
        spark,
        [*duplicate_lines, *unique_lines, *filler, *duplicate_lines],
        known=(1, 2, 2, None),
    )
    month = date(2025, 1, 1)
    assert_rows_equal(
        audit_df.filter("project IS DISTINCT FROM 'other'"),
        [
            (JANUARY_FILE, "en", month, 14, 2, 2, 4, 2**41 + 7, 2),
            (JANUARY_FILE, "EN", month, 1, 0, 0, 0, 0, 0),
            (JANUARY_FILE, "listed twice", month, 2, 0, 0, 0, 2, 0),
            ("notes.txt", "en", None, 2, 1, 0, 0, 0, 6),
            (None, None, None, 1, 0, 0, 0, 0, 1),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(audit(spark, [])) == []
