"""Commands for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagejury import schemas
from pagejury.cli import options
from pagejury.cli.options import (
    DATA,
    JUDGE,
    SELECTION,
    STORE,
    WAREHOUSE,
    Args,
    option,
    warehouse,
)
from pagejury.jobs.ledger import compute_opening_supplies
from pagejury.operators.enrichment import build_context, summary_bodies
from pagejury.sources.arrivals import read_stream
from pagejury.sources.pageviews import read_pageview_stream
from pagejury.streaming import ledger, pageviews, verdicts
from pagejury.streaming.runner import await_queries

command = options.CommandRegistry()

STREAM = options.combine_options(
    option("folder", help="the folder in which files arrive"),
    option("--files-per-batch", type=int, help="the most files to take in at once"),
    option(
        "--interval",
        help="keep running, such as every '10 minutes' (default: catch up, end)",
    ),
    WAREHOUSE,
)


def _read_input_stream(
    spark: SparkSession, args: Args, spec: schemas.TableSpec
) -> DataFrame:
    return read_stream(spark, args.folder, spec, args.files_per_batch)


@command(STREAM, DATA, SELECTION)
def stream_pageviews(spark: SparkSession, args: Args) -> DataFrame:
    """Update monthly counts, totals and targets as page-view files arrive."""
    lines = read_pageview_stream(spark, args.folder, args.files_per_batch)
    tables = warehouse(spark, args)
    wiki = options.build_inputs(spark, args)
    query = pageviews.stream_pageviews(
        tables, wiki, lines, options.build_selection(args), args.interval
    )
    await_queries([query])
    return tables.table(schemas.TARGETS).read_or_empty()


@command(STREAM, JUDGE, STORE)
def stream_summaries(spark: SparkSession, args: Args) -> DataFrame:
    """Judge summaries as they arrive."""
    contexts = build_context(
        summary_bodies(_read_input_stream(spark, args, schemas.PAGE_SUMMARIES))
    )
    judge = options.judge(args)
    store = options.store(spark, args)
    query = verdicts.stream_verdicts(
        warehouse(spark, args), contexts, judge, store, args.interval
    )
    await_queries([query])
    return store.read()


@command(STREAM, STORE)
def stream_replies(spark: SparkSession, args: Args) -> DataFrame:
    """Upsert raw model replies as they arrive."""
    replies = _read_input_stream(spark, args, schemas.MODEL_REPLIES)
    store = options.store(spark, args)
    await_queries(
        [verdicts.stream_replies(warehouse(spark, args), replies, store, args.interval)]
    )
    return store.read()


@command(STREAM)
def stream_reply_health(spark: SparkSession, args: Args) -> DataFrame:
    """Count replies, failures and flags per model and hour as replies arrive."""
    replies = _read_input_stream(spark, args, schemas.MODEL_REPLIES)
    await_queries(
        [verdicts.stream_reply_health(warehouse(spark, args), replies, args.interval)]
    )
    return verdicts.get_reply_health_table(warehouse(spark, args)).read()


@command(STREAM)
def stream_balances(spark: SparkSession, args: Args) -> DataFrame:
    """Update balances and supplies as ledger rows arrive."""
    ledger_log = _read_input_stream(spark, args, schemas.LEDGER_LOG)
    await_queries(
        ledger.stream_balances(warehouse(spark, args), ledger_log, args.interval)
    )
    return ledger.get_balance_table(warehouse(spark, args)).read()


@command(STREAM, DATA)
def stream_issue_requests(spark: SparkSession, args: Args) -> DataFrame:
    """Evaluate incoming issue requests against the token supplies in the exported ledger."""
    opening_supplies = compute_opening_supplies(
        options.build_inputs(spark, args).read(schemas.LEDGER_LOG)
    )
    ledger_log = _read_input_stream(spark, args, schemas.LEDGER_LOG)
    await_queries(
        [
            ledger.stream_issue_requests(
                warehouse(spark, args), ledger_log, opening_supplies, args.interval
            )
        ]
    )
    return warehouse(spark, args).log(schemas.ISSUE_DECISIONS).read()
