"""Test that streaming results match the batch jobs after a crash, restart and batch replay."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pagejury import schemas
from pagejury.jobs.pageviews import backfill, load_months
from pagejury.jobs.replies import store_replies
from pagejury.jobs.verdict_store import VerdictStore
from pagejury.operators.enrichment import build_context, summary_bodies
from pagejury.session import setting
from pagejury.sources.arrivals import read_stream
from pagejury.sources.pageviews import read_pageview_stream, read_pageviews
from pagejury.sources.warehouse import Warehouse
from pagejury.streaming import ledger, pageviews, runner, verdicts
from tests.fakes import fake_judge, read_recorded_calls
from tests.helpers import (
    create_arrow_table,
    assert_rows_equal,
    create_df,
    make_ledger_row,
    make_reply,
    make_request_row,
    rows,
    verdict,
    write_tables,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def with_a_crash(monkeypatch):
    """Return a helper that fails a stream after processing its first batch, forcing a replay."""

    def start_and_fail(warehouse, name, stream, handle, *args, **kwargs):
        def handle_and_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise InterruptedError

        return runner.start(warehouse, name, stream, handle_and_fail, *args, **kwargs)

    def run(module, start_queries):
        with monkeypatch.context() as patch:
            patch.setattr(module, "start", start_and_fail)
            for query in start_queries():
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    query.awaitTermination()

    return run


@pytest.fixture
def deliver(spark, inbox, with_a_crash):
    """Return a helper that streams two files, crashing on the first and restarting for both."""

    def run(module, start_queries, spec, first_batch, second_batch):
        def start_on_inbox():
            return start_queries(read_stream(spark, str(inbox), spec))

        with setting(spark, "spark.sql.shuffle.partitions", "2"):
            pq.write_table(
                create_arrow_table(spec, first_batch), inbox / "first.parquet"
            )
            with_a_crash(module, start_on_inbox)
            pq.write_table(
                create_arrow_table(spec, second_batch), inbox / "second.parquet"
            )
            runner.await_queries(start_on_inbox())

    return run


def test_pageview_files_are_counted_exactly_once(
    spark, warehouse, inbox, tmp_path, with_a_crash
):
    wiki_dir = write_tables(
        tmp_path / "wiki",
        wiki_page=[(1, 0, "A"), (2, 0, "B")],
        categorylinks=[(1, 1, "page"), (2, 1, "page")],
        linktarget=[(1, b"Living_people")],
    )

    def start_queries():
        views_df = read_pageview_stream(spark, str(inbox))
        return [
            pageviews.stream_pageviews(warehouse, Warehouse(spark, wiki_dir), views_df)
        ]

    (inbox / "pageviews-202402-user.csv").write_text("en A 1 app 5 A5\n")
    load_months(warehouse, read_pageviews(spark, str(inbox)))
    with_a_crash(pageviews, start_queries)
    (inbox / "pageviews-202401-user.csv").write_text("en B 2 app 3 A3\n")
    old_timestamp = datetime(2001, 1, 1).timestamp()
    os.utime(inbox / "pageviews-202401-user.csv", (old_timestamp, old_timestamp))
    (inbox / "pageviews-20240229-user.csv").write_text("en A 1 app 2 A2\n")
    (inbox / "pageviews-202413-user.csv").write_text("en A 1 app 100 A100\n")
    runner.await_queries(start_queries())
    assert rows(warehouse.read(schemas.TARGETS)) == [(1, 7, 1), (2, 3, 1)]


def test_late_arriving_file_adds_to_batch_loaded_totals(
    spark, warehouse, inbox, tmp_path
):
    wiki = Warehouse(spark, write_tables(tmp_path / "wiki"))
    initial_path, backfill_path = (
        tmp_path / f"pageviews-{day}-user.csv" for day in (202401, 20240130)
    )
    initial_path.write_text("en A 1 app 100 A100\nen B 2 app 50 A50\n")
    backfill_path.write_text("en C 3 app 1 A1\n")
    load_months(warehouse, read_pageviews(spark, str(initial_path)))
    backfill(warehouse, 1, read_pageviews(spark, str(backfill_path)))
    (inbox / backfill_path.name).write_text(backfill_path.read_text())
    (inbox / "pageviews-20240131-user.csv").write_text("en A 1 app 7 A7\n")
    views_df = read_pageview_stream(spark, str(inbox))
    runner.await_queries([pageviews.stream_pageviews(warehouse, wiki, views_df)])
    assert rows(warehouse.read(schemas.TOTAL_VIEWS)) == [(1, 107), (2, 50), (3, 1)]


def test_contexts_are_judged_once(warehouse, deliver, tmp_path):
    store = VerdictStore(warehouse)
    judge = fake_judge(tmp_path / "calls")

    def start_queries(summaries_df):
        contexts_df = build_context(summary_bodies(summaries_df))
        return [verdicts.stream_verdicts(warehouse, contexts_df, judge, store)]

    first_batch = [
        ("A_a", "ok", "wins"),
        ("B b", "ok", "loses"),
        ("C", "ok", "down"),
        ("D", "error", ""),
    ]
    second_batch = [("A a", "ok", "loses"), ("B_b", "ok", "wins")]
    deliver(verdicts, start_queries, schemas.PAGE_SUMMARIES, first_batch, second_batch)
    assert rows(store.read(), "title", "rationale") == [
        ("A a", "wins"),
        ("B b", "wins"),
    ]
    assert rows(warehouse.log(schemas.FAILED_CALLS).read(), "title") == [("C",)]
    assert len(read_recorded_calls(tmp_path / "calls")) == 5
    replies_df = create_df(
        warehouse.spark, schemas.MODEL_REPLIES, [make_reply(1, page_title="A_a")]
    )
    store_replies(warehouse, replies_df, store)
    assert rows(store.read(), "rationale") == [("wins",), ("wins",)]


FIRST_REPLIES = [make_reply(1, minute=70), make_reply(2, 2), make_reply(3, error="x")]
SECOND_REPLIES = [
    *FIRST_REPLIES[1:],
    make_reply(4, flag=False),
    make_reply(5, 2, False, confidence=0.5),
]


def test_late_and_duplicate_replies_do_not_change_verdicts(spark, warehouse, deliver):
    store = VerdictStore(
        warehouse, create_df(spark, schemas.VERDICTS, [verdict("Old")])
    )

    def start_queries(replies_df):
        return [verdicts.stream_replies(warehouse, replies_df, store)]

    deliver(
        verdicts, start_queries, schemas.MODEL_REPLIES, FIRST_REPLIES, SECOND_REPLIES
    )
    flags = rows(store.read(), "title", "canceled")
    assert flags == [("Old", True), ("Page 1", True), ("Page 2", False)]
    assert rows(warehouse.read(schemas.FAILED_REPLIES), "reply_id") == [(3,)]


def test_hourly_health_counts_each_reply_once(warehouse, deliver):
    def start_queries(replies_df):
        return [verdicts.stream_reply_health(warehouse, replies_df)]

    deliver(
        verdicts, start_queries, schemas.MODEL_REPLIES, FIRST_REPLIES, SECOND_REPLIES
    )
    assert_rows_equal(
        verdicts.get_reply_health_table(warehouse).read().drop("version", "model"),
        [
            (datetime(2025, 1, 1, 0), 4, 1, 1, 0.7),
            (datetime(2025, 1, 1, 1), 1, 0, 1, 0.8),
        ],
    )


def test_balances_count_each_transfer_once(warehouse, deliver):
    first_batch = [
        make_ledger_row(5, "a", "b", 30),
        make_ledger_row(6, "b", None, 10),
        make_ledger_row(7, "a", "b", -1),
    ]
    second_batch = [
        *first_batch,
        make_ledger_row(1, None, "A", 100),
        make_request_row(8, "a", 1),
    ]

    def start_queries(log_df):
        return ledger.stream_balances(warehouse, log_df)

    deliver(ledger, start_queries, schemas.LEDGER_LOG, first_batch, second_batch)
    balances_df = ledger.get_balance_table(warehouse).read().drop("version")
    assert rows(balances_df) == [("a", "t", 70, 5), ("b", "t", 20, 6)]
    assert rows(ledger.get_supply_table(warehouse).read().drop("version")) == [
        ("t", 90)
    ]
    assert rows(warehouse.read(schemas.REJECTED_TRANSFERS), "seq", "reason") == [
        (7, "bad_amount")
    ]


def test_no_token_is_issued_twice(spark, warehouse, deliver):
    opening_supplies_df = create_df(spark, schemas.SUPPLIES, [("held", 4)])
    first_batch = [make_request_row(1, "a", 0, "x"), make_request_row(2, "a", 7, "y")]
    new_requests = [
        make_request_row(seq, "b", 9, token)
        for seq, token in [(3, "x"), (4, "y"), (5, "held")]
    ]

    def start_queries(log_df):
        return [ledger.stream_issue_requests(warehouse, log_df, opening_supplies_df)]

    deliver(
        ledger,
        start_queries,
        schemas.LEDGER_LOG,
        first_batch,
        first_batch + new_requests,
    )
    decisions_df = warehouse.log(schemas.ISSUE_DECISIONS).read()
    assert rows(decisions_df, "seq", "supply_before") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 7),
        (5, 4),
    ]
