"""Tests that daily token history needs one shuffle and gives the same results for skewed tokens."""

from __future__ import annotations

from datetime import date

import pytest

from pagejury import schemas
from pagejury.operators.ledger import flatten_transfers
from pagejury.operators.ledger_history import daily_history
from tests.helpers import (
    assert_rows_equal,
    create_df,
    make_ledger_row,
    rows,
    measure_shuffle_row_counts,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

MAX_DECIMAL_38 = 10**38 - 1
DISTINCT_TOKENS = [f"token {number}" for number in range(4000)]
SKEWED_TOKENS = ["t"] * 4000


def history(spark, records):
    return daily_history(
        flatten_transfers(create_df(spark, schemas.LEDGER_LOG, records))
    )


def make_zero_amount_transfers(tokens):
    """Build a zero-amount transfer between two accounts on day 1 for each entry in ``tokens``."""
    return [
        make_ledger_row(seq, "a", "b", 0, token)
        for seq, token in enumerate(tokens, start=1000)
    ]


def test_unskewed_transfers_are_shuffled_once(spark):
    assert measure_shuffle_row_counts(
        history(spark, make_zero_amount_transfers(DISTINCT_TOKENS))
    ) == [len(DISTINCT_TOKENS)]


def test_skewed_token_is_aggregated_before_shuffle(spark):
    assert (
        0
        < max(
            measure_shuffle_row_counts(
                history(spark, make_zero_amount_transfers(SKEWED_TOKENS))
            )
        )
        < 100
    )


@pytest.mark.parametrize(
    "others", [DISTINCT_TOKENS, SKEWED_TOKENS], ids=["ordinary", "busy"]
)
def test_edge_case_transfers_give_same_history_with_and_without_skew(spark, others):
    records = [
        make_ledger_row(1, None, "a", 10),
        make_ledger_row(2, "A", "b", 4, token="T"),
        make_ledger_row(3, "b", "a", 4),
        make_ledger_row(4, "a", "a", 7, day=2),
        make_ledger_row(5, "overdrawn", "b", 3, day=2),
        make_ledger_row(6, "a", None, 10, day=3),
        make_ledger_row(7, "b", "c", 0, day=5),
        *(make_ledger_row(seq, None, "c", MAX_DECIMAL_38, day=6) for seq in (8, 9)),
        make_ledger_row(10, "c", None, MAX_DECIMAL_38, day=7),
        make_ledger_row(11, "early", None, 2, day=8),
        make_ledger_row(12, None, "early", 2, logged_at=None),
        make_ledger_row(13, "a", None, 0, ids=["u", "u"], amounts=["1", "4"]),
        make_ledger_row(14, None, None, 1, day=9),
        make_ledger_row(15, "a", "b", 1, token=None, day=9),
    ]
    history_df = history(
        spark, [*records, *make_zero_amount_transfers(others), *records]
    )
    assert_rows_equal(
        history_df.filter("token_id IS NULL OR token_id NOT LIKE 'token %'"),
        [
            ("t", None, 2, 0, 0, 2, 1),
            ("t", date(2025, 1, 1), 10, 0, 8, 12, 2),
            ("t", date(2025, 1, 2), 0, 0, 10, 12, 3),
            ("t", date(2025, 1, 3), 0, 10, 0, 2, 2),
            ("t", date(2025, 1, 5), 0, 0, 0, 2, 2),
            ("t", date(2025, 1, 6), None, 0, 0, None, 3),
            ("t", date(2025, 1, 7), 0, MAX_DECIMAL_38, 0, None, 3),
            ("t", date(2025, 1, 8), 0, 2, 0, MAX_DECIMAL_38, 2),
            ("u", date(2025, 1, 1), 0, 5, 0, -5, 0),
        ],
    )


def test_empty_log_has_no_history(spark):
    assert rows(history(spark, [])) == []
