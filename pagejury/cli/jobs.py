"""Commands for the batch jobs that read files or call services."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pagejury import schemas
from pagejury.cli import options
from pagejury.cli.options import (
    DATA,
    JUDGE,
    SELECTION,
    STORE,
    SUMMARIES,
    WAREHOUSE,
    Args,
    build_inputs,
    option,
    build_selection,
    warehouse,
)
from pagejury.jobs import judging, pageviews, staging, texts
from pagejury.jobs.refresh import full_refresh
from pagejury.jobs.trial import evaluate_models
from pagejury.operators.dump_index import parse_index
from pagejury.operators.news import collect_news
from pagejury.sources.dump import read_dump_pages
from pagejury.sources.exemplars import read_exemplars
from pagejury.sources.pageviews import read_monthly_pageviews, read_pageviews

command = options.CommandRegistry()

DUMP_FILE = option("dump", help="the XML dump, plain or bzip2")
PAGEVIEW_FILES = options.combine_options(
    option("paths", nargs="*", help="page-view files, or folders of them"),
    options.key_value_option(
        "--file", "YYYYMM=PATH", "instead: a file of any name, with its month"
    ),
)


def _read_pageview_lines(spark: SparkSession, args: Args) -> DataFrame:
    if bool(args.paths) == bool(args.file):
        raise SystemExit("Give either paths or --file")
    return (
        read_pageviews(spark, args.paths)
        if args.paths
        else read_monthly_pageviews(spark, args.file)
    )


@command(WAREHOUSE)
def create_tables(spark: SparkSession, args: Args) -> None:
    """Create any missing core tables as empty tables with their schemas."""
    texts.create_tables(warehouse(spark, args))


@command(
    option("downloads", help="the folder of downloaded files"),
    option("store", help="the folder that the other jobs read"),
    option("--dry-run", action="store_true", help="only plan, and copy nothing"),
    WAREHOUSE,
)
def stage(spark: SparkSession, args: Args) -> DataFrame:
    """Copy new page-view files and the latest dump to storage."""
    return staging.stage_files(
        warehouse(spark, args), args.downloads, args.store, args.dry_run
    )


@command(
    PAGEVIEW_FILES,
    option("--project", help="count only this wiki"),
    WAREHOUSE,
    DATA,
    SELECTION,
)
def load_pageviews(spark: SparkSession, args: Args) -> DataFrame:
    """Overwrite the months covered by the given files, then rebuild totals and targets."""
    lines = _read_pageview_lines(spark, args)
    return pageviews.refresh_targets(
        warehouse(spark, args),
        build_inputs(spark, args),
        lines,
        build_selection(args),
        args.project,
    )


@command(
    PAGEVIEW_FILES,
    option(
        "--load-id",
        type=int,
        required=True,
        help="such as today's date; an id counts once",
    ),
    WAREHOUSE,
)
def backfill(spark: SparkSession, args: Args) -> DataFrame:
    """Add late-arriving page-view files to the stored monthly counts and totals."""
    return pageviews.backfill(
        warehouse(spark, args), args.load_id, _read_pageview_lines(spark, args)
    )


@command(
    option("--table", default=schemas.TARGETS.name, help="the table to replace"),
    WAREHOUSE,
    DATA,
    SELECTION,
)
def select_targets(spark: SparkSession, args: Args) -> DataFrame:
    """Rebuild a target table from the stored totals."""
    table = schemas.TARGETS.named(args.table)
    wiki = build_inputs(spark, args)
    return pageviews.rebuild_targets(
        warehouse(spark, args), wiki, build_selection(args), table
    )


@command(
    option("index", help="the dump's index file"),
    option(
        "--drop-colon-titles", action="store_true", help="drop titles that hold a colon"
    ),
    WAREHOUSE,
)
def load_index(spark: SparkSession, args: Args) -> DataFrame:
    """Overwrite the dump index table."""
    return texts.load_index(warehouse(spark, args), args.index, args.drop_colon_titles)


@command(
    DUMP_FILE, option("--markdown", action="store_true", help="also convert"), WAREHOUSE
)
def load_dump(spark: SparkSession, args: Args) -> DataFrame:
    """Overwrite the current pages table and, optionally, the Markdown table."""
    pages = texts.load_dump(warehouse(spark, args), read_dump_pages(spark, args.dump))
    return (
        texts.convert_to_markdown(warehouse(spark, args), pages)
        if args.markdown
        else pages
    )


@command(DUMP_FILE, WAREHOUSE)
def extract_texts(spark: SparkSession, args: Args) -> DataFrame:
    """Extract and save the wikitext of the stored targets."""
    return texts.extract_target_texts(
        warehouse(spark, args), read_dump_pages(spark, args.dump)
    )


@command(option("folder", help="holds the dump's bzip2 files"), WAREHOUSE, DATA)
def seek_texts(spark: SparkSession, args: Args) -> DataFrame:
    """Save the stored targets' wikitext, using the index to read only the required streams."""
    index = parse_index(build_inputs(spark, args).read(schemas.DUMP_STREAM_INDEX))
    return texts.seek_target_texts(warehouse(spark, args), args.folder, index)


@command(
    option("labels", help="YAML files that list subjects under their label"), WAREHOUSE
)
def load_exemplars(spark: SparkSession, args: Args) -> DataFrame:
    """Overwrite the table of hand-labelled examples."""
    table = warehouse(spark, args).table(schemas.EXEMPLARS)
    return table.replace(read_exemplars(spark, args.labels))


@command(
    option("--dump", help="an XML dump to fall back on"), WAREHOUSE, DATA, SUMMARIES
)
def enrich(spark: SparkSession, args: Args) -> DataFrame:
    """Fetch and save the text of every stored target."""
    dump_pages = read_dump_pages(spark, args.dump) if args.dump else None
    service = options.build_summary_service(spark, args)
    return texts.enrich_targets(
        warehouse(spark, args), build_inputs(spark, args), service, dump_pages
    )


@command(option("--run", help="the same name resumes"), WAREHOUSE, DATA, JUDGE, STORE)
def judge(spark: SparkSession, args: Args) -> DataFrame:
    """Judge the stored targets with a model and upsert the verdicts."""
    store = options.store(spark, args)
    wiki = build_inputs(spark, args)
    judging.judge_targets(
        warehouse(spark, args), wiki, options.judge(args), store, args.run
    )
    return store.read_with_changes().groupBy("change_kind").count()


@command(WAREHOUSE, DATA, JUDGE)
def try_out(spark: SparkSession, args: Args) -> DataFrame:
    """Preview model answers for the stored targets and their news without updating verdicts."""
    tables = warehouse(spark, args)
    contexts = judging.build_target_contexts(tables, build_inputs(spark, args))
    contexts_with_news = collect_news(
        contexts, tables.table(schemas.NEWS).read_or_empty()
    )
    return judging.preview_answers(tables, contexts_with_news, options.judge(args))


@command(
    option("--run", required=True, help="the trial's name; the same name resumes"),
    option(
        "--against",
        action="append",
        default=[],
        metavar="MODEL",
        help="another candidate",
    ),
    WAREHOUSE,
    DATA,
    SUMMARIES,
    JUDGE,
)
def trial(spark: SparkSession, args: Args) -> DataFrame:
    """Rank candidate models by agreement with the hand-labelled examples."""
    wiki = build_inputs(spark, args)
    base_judge = options.judge(args)
    return evaluate_models(
        warehouse(spark, args),
        wiki,
        args.run,
        exemplars=wiki.read(schemas.EXEMPLARS),
        summaries=options.build_summary_service(spark, args),
        prompts=base_judge.prompts,
        models=[
            replace(base_judge.model, name=name) for name in (args.model, *args.against)
        ],
    )


@command(
    PAGEVIEW_FILES,
    option("--run", required=True, help="such as today's date; the same name resumes"),
    WAREHOUSE,
    DATA,
    SELECTION,
    SUMMARIES,
    JUDGE,
    STORE,
)
def refresh(spark: SparkSession, args: Args) -> DataFrame:
    """Run the full pipeline from page-view files to verdicts."""
    return full_refresh(
        warehouse(spark, args),
        build_inputs(spark, args),
        args.run,
        lines=_read_pageview_lines(spark, args),
        summaries=options.build_summary_service(spark, args),
        judge=options.judge(args),
        store=options.store(spark, args),
        selection=build_selection(args),
    )
