"""Test the token ledger using small synthetic logs."""

from __future__ import annotations

from pagejury import schemas
from pagejury.jobs.ledger import issue_tokens, load_ledger
from pagejury.operators import ledger, ledger_history
from tests.helpers import create_df, make_ledger_row, make_request_row, rows

MAX_DECIMAL_38 = 10**38 - 1


def log(spark, *records):
    return create_df(spark, schemas.LEDGER_LOG, records)


def test_invalid_transfer_is_fully_rejected_without_duplicates(spark, warehouse):
    records = [
        make_ledger_row(1, None, "0XA", 0, ids=["T", "T"], amounts=["01", "2"]),
        make_ledger_row(2, None, None, 1),
        make_ledger_row(3, "a", "b", 1, ids=None),
        make_ledger_row(4, "a", "b", 1, ids=["t", "u"]),
        make_ledger_row(5, "a", "b", 1, ids=[None]),
        make_ledger_row(6, "a", "b", 1, ids=["t", "u"], amounts=["1", "1" * 39]),
        make_ledger_row(7, "a", "b", "1\n"),
        make_ledger_row(8, "a", "b", 1, ids=[], amounts=[]),
        make_request_row(9, "a", 1),
    ]
    for _ in range(2):
        movements_df = load_ledger(warehouse, log(spark, *records, *records))
        assert rows(movements_df.drop("logged_at")) == [
            (1, 0, None, "0xa", "t", 1),
            (1, 1, None, "0xa", "t", 2),
        ]
    reasons = [
        "no_address",
        "no_list",
        "uneven_lists",
        "null_id",
        "bad_amount",
        "bad_amount",
    ]
    rejected_df = warehouse.read(schemas.REJECTED_TRANSFERS)
    assert rows(rejected_df, "seq", "reason") == list(enumerate(reasons, start=2))


def test_token_is_issued_only_when_supply_is_zero(spark, warehouse):
    records = [
        *(
            make_request_row(seq, "a", amount, "new")
            for seq, amount in [(1, 0), (2, 5000), (3, 9)]
        ),
        make_request_row(4, "a", 6, "burned"),
        make_request_row(5, "a", 6, "held", subject="Held"),
        make_request_row(6, None, 1, "new"),
        make_ledger_row(7, None, "a", 100, "burned"),
        make_ledger_row(8, "a", None, 100, "burned"),
        make_ledger_row(9, None, "a", 50, "held"),
    ]
    decisions = [
        (1, 0, "accepted"),
        (2, 0, "accepted"),
        (3, 5000, "rejected"),
        (4, 0, "accepted"),
    ]
    decisions += [(5, 50, "rejected"), (6, None, "invalid")]
    columns = ("seq", "supply_before", "decision")
    assert rows(issue_tokens(warehouse, log(spark, *records)), *columns) == decisions

    extended_log_df = log(spark, *records, make_request_row(70, "b", 1, "new"))
    assert rows(issue_tokens(warehouse, extended_log_df), *columns) == [
        *decisions,
        (70, 5000, "rejected"),
    ]
    balances_df = ledger.balances(warehouse.read(schemas.ISSUED_MINTS))
    assert rows(balances_df.drop("received", "sent")) == [
        ("a", "burned", 6),
        ("a", "new", 5000),
    ]
    assert (5, "held", "Held", 50) in rows(warehouse.read(schemas.REJECTED_REQUESTS))


def test_holding_defaults_to_zero_for_unknown_address_or_token(spark):
    records = [make_ledger_row(1, None, "a", 100), make_ledger_row(2, "a", None, 50)]
    movements_df = ledger.flatten_transfers(
        log(spark, *records, make_ledger_row(3, "a", "b", 20))
    )
    assert rows(ledger.holding(movements_df, "T", "A")) == [(50, 30)]
    assert rows(ledger.holding(movements_df, "t", "nobody")) == [(50, 0)]
    assert rows(ledger.holding(movements_df, "nothing")) == [(0,)]


def test_only_overflowing_sums_are_null(spark):
    mints = [make_ledger_row(seq, None, "a", MAX_DECIMAL_38) for seq in (1, 2)]
    log_df = log(
        spark,
        *mints,
        make_ledger_row(3, "a", None, MAX_DECIMAL_38, day=2),
        make_request_row(4, "a", 1),
    )
    movements_df = ledger.flatten_transfers(log_df)
    assert rows(ledger.balances(movements_df)) == [
        ("a", "t", None, MAX_DECIMAL_38, MAX_DECIMAL_38)
    ]
    assert rows(ledger.total_supply(movements_df)) == [
        ("t", None, MAX_DECIMAL_38, MAX_DECIMAL_38)
    ]
    assert rows(ledger_history.holdings_at_request(log_df)) == [
        (4, "a", "t", MAX_DECIMAL_38, MAX_DECIMAL_38)
    ]
    daily_rows = rows(ledger_history.daily_history(movements_df))
    assert [row[-2:] for row in daily_rows] == [(None, 1), (MAX_DECIMAL_38, 1)]


def test_overdraft_is_reported_even_if_balance_recovers(spark):
    records = [
        make_ledger_row(1, "b", "b", 9),
        make_ledger_row(2, "a", "b", 2),
        make_ledger_row(3, "a", "b", 3),
        make_ledger_row(4, None, "a", 6),
        *(make_ledger_row(seq, "c", None, MAX_DECIMAL_38) for seq in (5, 6)),
    ]
    assert rows(
        ledger_history.find_overdrafts(ledger.flatten_transfers(log(spark, *records)))
    ) == [
        ("a", "t", 2, -2, -5, 1),
        ("c", "t", 5, -MAX_DECIMAL_38, None, None),
    ]
