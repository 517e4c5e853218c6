"""Test failure handling, recovery and idempotency of model calls and verdict storage."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import date

import duckdb
import pytest
from pyspark.errors import PythonException

from pagejury import schemas
from pagejury.jobs import judging, replies
from pagejury.jobs.refresh import full_refresh
from pagejury.jobs.trial import evaluate_models
from pagejury.jobs.verdict_store import ServingDatabase, VerdictStore
from pagejury.operators.enrichment import build_context
from pagejury.operators.replies import check_replies, to_verdict
from pagejury.plans.judging import build_model_requests
from pagejury.plans.steps_sql import BUILD_MESSAGES
from pagejury.plans.targets_sql import TOP_TARGETS
from pagejury.sources.warehouse import Warehouse
from tests.fakes import fake_connection, fake_judge, fake_summaries, read_recorded_calls
from tests.helpers import (
    answer,
    assert_rows_equal,
    create_df,
    make_reply,
    rows,
    fetch_sql_rows,
    verdict,
    write_tables,
)


@pytest.fixture
def notes(tmp_path):
    return tmp_path / "calls"


def contexts(spark, **bodies):
    return build_context(
        create_df(spark, "page_title string, page_body string", bodies.items())
    )


def log(spark, *records):
    return create_df(spark, schemas.MODEL_REPLIES, records)


def test_failed_call_does_not_affect_other_rows(spark, warehouse, notes):
    pages_df = contexts(spark, A_a="bad", B="", C="down", D="cut", E="odd")
    results_df = judging.preview_answers(warehouse, pages_df, fake_judge(notes))
    expected = [("A a", True, "amends"), ("B", False, "amends")]
    assert rows(results_df, "page_title", "result", "penance") == expected
    failures = rows(warehouse.read(schemas.FAILED_CALLS), "title", "reason")
    assert failures == [("C", "call_failed"), ("D", "bad_json"), ("E", "call_failed")]
    assert len(read_recorded_calls(notes)) == 5


def test_request_includes_messages_schema_and_limits(spark, warehouse, notes):
    fake_judge(notes).ask(warehouse, contexts(spark, A_a="text"))
    [call] = read_recorded_calls(notes)
    assert call["messages"] == [
        {"role": "system", "content": "You review honesty."},
        {"role": "user", "content": "Judge honesty.\nA a\n\ntext\n\n# Recent News:\n"},
    ]
    assert (call["model"], call["max_tokens"], call["timeout_s"]) == ("fake", 2048, 600)
    assert call["json_schema"]["properties"]["penance"] == {"type": ["string", "null"]}


def test_calls_are_throttled_and_randomly_ordered(spark, warehouse, notes):
    judge = fake_judge(notes, model_settings={"concurrency": 1, "pause_s": 0.1})
    start_time = time.monotonic()
    judge.ask(warehouse, contexts(spark, **{f"P{i:02}": "" for i in range(30)}))
    assert time.monotonic() - start_time > 3
    prompts = [call["messages"][1]["content"] for call in read_recorded_calls(notes)]
    assert len(prompts) == 30 and prompts != sorted(prompts)


def test_only_new_changed_or_retried_requests_are_sent(spark, warehouse, notes):
    judge = fake_judge(notes)
    judge.ask(
        warehouse, contexts(spark, A="same", B="old", C="down", D="gone"), "monday"
    )
    pages_df = contexts(spark, A="same", B="new", C="down")
    expected = [("A", "same"), ("B", "new"), ("C", None)]
    for run_id, expected_calls in [
        ("monday", 5),
        ("tuesday", 6),
        ("tuesday", 6),
        (None, 7),
    ]:
        assert (
            rows(judge.ask(warehouse, pages_df, run_id), "title", "rationale")
            == expected
        )
        assert len(read_recorded_calls(notes)) == expected_calls


def test_interrupted_run_preserves_committed_replies(spark, warehouse, notes):
    pages_df = contexts(spark, **{f"P{i}": "" for i in range(12)})
    judge_args = notes, ["honesty", "fair_play"], {"concurrency": 1}
    with pytest.raises(PythonException, match="stopped"):
        fake_judge(*judge_args, stop_after=16, calls_per_commit=8).ask(
            warehouse, pages_df
        )
    assert len(read_recorded_calls(notes)) == 16
    assert (
        fake_judge(*judge_args).ask(warehouse, pages_df).count()
        == len(read_recorded_calls(notes))
        == 24
    )


def test_spark_job_count_does_not_scale_with_commits(spark, tmp_path, notes):
    pages_df = contexts(spark, **{f"P{i}": "" for i in range(40)})
    job_counts = []
    for calls_per_commit in (1, 1000):
        job_group = f"every {calls_per_commit}"
        spark.sparkContext.setJobGroup(job_group, job_group)
        judge = fake_judge(notes, calls_per_commit=calls_per_commit)
        assert (
            judge.ask(Warehouse(spark, str(tmp_path / job_group)), pages_df).count()
            == 40
        )
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        )
    assert job_counts[0] <= job_counts[1] + 1


def test_log_replay_does_not_overwrite_newer_verdict(spark, warehouse, notes):
    store = VerdictStore(warehouse)
    log_df = log(spark, make_reply(1))
    replies.store_replies(warehouse, log_df, store)
    for text in ("first", "second", "first"):
        store.upsert(
            to_verdict(fake_judge(notes).ask(warehouse, contexts(spark, Page_1=text)))
        )
        replies.store_replies(warehouse, log_df, store)
        assert rows(store.read(), "rationale") == [(text,)]
    assert len(read_recorded_calls(notes)) == 2


def test_nested_object_with_duplicate_key_is_reported_as_bad_fields(spark):
    contents = [
        '{"is_toxic":{"a":1,"a":2}}',
        '{"is_toxic":{"a":1,"a":2}} x',
        '{"is_toxic":{"a"}}',
    ]
    checked_df = check_replies(
        log(spark, *(make_reply(n, content=c) for n, c in enumerate(contents)))
    )
    expected = ["bad_fields", "bad_json", "bad_json"]
    assert rows(checked_df, "reply_id", "status") == list(enumerate(expected))


def test_incremental_run_reports_action_per_target(spark, warehouse, notes, tmp_path):
    pages = [(page_id, 0, title) for page_id, title in enumerate("ABCD")]
    wiki = Warehouse(spark, write_tables(tmp_path / "wiki", wiki_page=pages))
    targets_df = create_df(
        spark, schemas.TARGETS, [(page_id, 1, 1) for page_id in range(4)]
    )
    warehouse.table(schemas.TARGETS).replace(targets_df)
    store = VerdictStore(warehouse)
    for run_id, texts in [
        ("one", ["same", "old", "down"]),
        ("two", ["same", "cut", "down", "late"]),
    ]:
        bodies = [(page_id, "", "summary", text) for page_id, text in enumerate(texts)]
        warehouse.table(schemas.BODIES).replace(
            create_df(spark, schemas.BODIES, bodies)
        )
        report_df = judging.rejudge_targets(
            warehouse, wiki, fake_judge(notes), store, run_id
        )
    assert rows(
        report_df, "page_id", "action", "status", "rationale", "calls_saved"
    ) == [
        (0, "reused", "valid", "same", 1),
        (1, "changed", "bad_json", "old", 1),
        (2, "retried", "call_failed", None, 1),
        (3, "new", "valid", "late", 1),
    ]
    assert len(read_recorded_calls(notes)) == 6


def test_repeated_evaluation_records_each_model_once(spark, warehouse, notes, tmp_path):
    pages = [
        (page_id, 0, title) for page_id, title in enumerate(["A_a", "B", "C", "D"])
    ]
    wiki = Warehouse(spark, write_tables(tmp_path / "wiki", wiki_page=pages))
    labels = [("A a", "canceled")] * 2 + [
        ("B", "safe"),
        ("C", "safe"),
        ("C", "canceled"),
    ]
    judge = fake_judge(notes)
    for _ in range(2):
        ranking_df = evaluate_models(
            warehouse,
            wiki,
            "spring",
            exemplars=create_df(spark, schemas.EXEMPLARS, labels),
            summaries=fake_summaries(tmp_path / "lookups", {"A_a": "bad", "B": "down"}),
            prompts=judge.prompts,
            models=[replace(judge.model, name=name) for name in ("elm", "ash")],
        )
    expected = [("ash", 2, 1, 1, 0.5, 1), ("elm", 2, 1, 1, 0.5, 2)]
    assert rows(ranking_df.drop("mean_confidence")) == expected
    results_df = warehouse.read(schemas.RUN_RESULTS).join(
        warehouse.read(schemas.RUNS), "instance_id"
    )
    assert rows(results_df, "instance_name") == [
        ("trial spring (ash)",),
        ("trial spring (elm)",),
    ]
    failures_df = warehouse.read(schemas.TRIAL_FAILURES)
    assert rows(failures_df, "model", "title") == [("ash", "B"), ("elm", "B")]
    assert len(read_recorded_calls(notes)) == 4


def test_full_refresh_resumes_without_duplicate_calls(
    spark, warehouse, notes, tmp_path, monkeypatch
):
    titles = ["Flagged_one", "Clear", "Missing", "Failing", "Not_a_member"]
    wiki_dir = write_tables(
        tmp_path / "wiki",
        wiki_page=[(page_id, 0, title) for page_id, title in enumerate(titles)],
        categorylinks=[(page_id, 1, "page") for page_id in range(4)],
        linktarget=[(1, b"Living_people")],
    )
    views_df = create_df(
        spark,
        schemas.MONTHLY_VIEWS,
        [(date(2024, 1, 1), page_id, 1) for page_id in range(5)],
    )
    summaries = fake_summaries(
        notes, {"Flagged_one": "bad", "Clear": "", "Missing": None}
    )
    store = VerdictStore(
        warehouse, create_df(spark, schemas.VERDICTS, map(verdict, ["Clear", "Old"]))
    )

    def run_refresh():
        services = dict(summaries=summaries, judge=fake_judge(notes), store=store)
        report_df = full_refresh(
            warehouse, Warehouse(spark, wiki_dir), "monday", lines=views_df, **services
        )
        return rows(
            report_df, "store_state", "canceled_count", "revocable_count", "total_count"
        )

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "upsert", raise_interrupted)
        run_refresh()
    assert run_refresh() == run_refresh() == [("after", 2, 1, 3), ("before", 2, 2, 2)]
    lookups = [call for call in read_recorded_calls(notes) if isinstance(call, str)]
    assert (
        sorted(lookups) == sorted(titles[:4])
        and len(read_recorded_calls(notes)) == 4 + 2
    )
    changes = rows(store.read_with_changes(), "title", "change_kind")
    assert changes == [
        ("Clear", "updated"),
        ("Flagged one", "inserted"),
        ("Old", "kept"),
    ]


def test_store_replies_handles_duplicate_and_out_of_order_replies(spark, warehouse):
    initial_df = create_df(
        spark, schemas.VERDICTS, [verdict("Page 1", penance="stored")]
    )
    store = VerdictStore(warehouse, initial_df)
    newer = [
        make_reply(5, minute=9, content=answer(revocable=False)),
        make_reply(6, 2),
        make_reply(7, error="x"),
    ]
    replies.store_replies(warehouse, log(spark, *newer, *newer), store)
    stored_rows = rows(store.read())
    assert rows(store.read().filter("title = 'Page 1'"), "id", "penance") == [
        ("id of Page 1", None)
    ]

    replies.store_replies(
        warehouse, log(spark, *newer[1:], make_reply(8, flag=False)), store
    )
    assert rows(store.read()) == stored_rows
    assert rows(warehouse.read(schemas.FAILED_REPLIES), "reply_id", "title") == [
        (7, "Page 1")
    ]


def test_record_runs_upsert_preserves_ids_and_other_results(spark, warehouse, tmp_path):
    wiki = Warehouse(
        spark, write_tables(tmp_path / "wiki", wiki_page=[(1, 0, "A"), (2, 0, "B")])
    )
    columns = ("instance_id", "page_id", "id", "canceled")
    initial_df = log(
        spark,
        make_reply(1),
        make_reply(2, 2),
        make_reply(3, instance_id=2),
        make_reply(4, 99),
    )
    before = rows(replies.record_runs(warehouse, wiki, initial_df), *columns)
    after = rows(
        replies.record_runs(warehouse, wiki, log(spark, make_reply(5, flag=False))),
        *columns,
    )
    assert len(before) == 3 and after == [(*before[0][:3], False), *before[1:]]
    assert rows(warehouse.read(schemas.RUNS)) == [
        (1, "run 1 (alder)"),
        (2, "run 2 (alder)"),
    ]


def test_publish_verdicts_is_idempotent(spark, warehouse):
    store = VerdictStore(
        warehouse, create_df(spark, schemas.VERDICTS, map(verdict, "ABC"))
    )
    source_df = create_df(
        spark, schemas.VERDICTS, [verdict("A"), verdict("B", penance=""), verdict("D")]
    )
    changes = rows(
        replies.publish_verdicts(warehouse, source_df, store),
        "title",
        "operation",
        "stored_id",
    )
    assert changes == [("B", "update", "id of B"), ("D", "insert", None)]
    assert rows(replies.publish_verdicts(warehouse, source_df, store)) == []
    assert rows(store.read().filter("title < 'D'"), "id") == [
        (f"id of {t}",) for t in "ABC"
    ]


def test_serving_database_upserts_only_changes_and_preserves_ids(
    spark, warehouse, notes
):
    table = warehouse.table(schemas.VERDICTS)
    table.replace(create_df(spark, schemas.VERDICTS, map(verdict, "AB")))
    source_df = create_df(
        spark, schemas.VERDICTS, [verdict("A"), verdict("B", None), verdict("O'Dee")]
    )
    replies.publish_verdicts(
        warehouse, source_df, ServingDatabase(table, fake_connection(notes))
    )

    calls = read_recorded_calls(notes)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE verdicts ({schemas.VERDICTS.ddl}, UNIQUE (title))")
        conn.execute(f"INSERT INTO verdicts FROM '{table.path}/*.parquet'")
        for statement, params in calls:
            conn.execute(statement.replace("%s", "?"), params)
        actual = conn.sql(
            "SELECT title, canceled, id LIKE 'id of %' FROM verdicts"
        ).fetchall()
    assert len(calls) == 2
    assert_rows_equal(
        actual, [("A", True, True), ("B", None, True), ("O'Dee", True, False)]
    )


def test_queue_positions_are_contiguous_per_dimension(spark, awkward_tables):
    queue_df = build_model_requests(spark, awkward_tables)
    statement = f"SELECT *, 2048 FROM ({BUILD_MESSAGES}) SEMI JOIN ({TOP_TARGETS}) USING (page_id)"
    expected = fetch_sql_rows(awkward_tables, statement)
    assert_rows_equal(queue_df.drop("queue_position"), expected)
    positions = range(1, len(expected) // 3 + 1)
    expected_positions = [
        (dim, pos) for dim in {row[1] for row in expected} for pos in positions
    ]
    assert_rows_equal(
        queue_df.select("dimension", "queue_position"), expected_positions
    )
