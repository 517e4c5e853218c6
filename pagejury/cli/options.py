"""Shared CLI options and factories for the objects they configure."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession

from pagejury import schemas
from pagejury.functions.prompts import Prompt
from pagejury.jobs.judging import Judge
from pagejury.jobs.verdict_store import BY_TITLE, BY_TITLE_AND_DIMENSION, VerdictStore
from pagejury.operators.enrichment import SummaryService, live_summary_service
from pagejury.operators.inference import Model
from pagejury.operators.targets import Selection
from pagejury.plans.inputs import Inputs
from pagejury.sources.warehouse import Warehouse
from pagejury.sources.web import MediaWikiFetcher, OllamaBackend

Args = argparse.Namespace
Option = Callable[[argparse.ArgumentParser], object]
Handler = Callable[[SparkSession, Args], DataFrame | None]


def option(*names: str, **kwargs: Any) -> Option:
    """Define a reusable option, taking the same arguments as ``add_argument``."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def combine_options(*options: Option) -> Option:
    """Combine several options into one."""
    return lambda parser: [add_option(parser) for add_option in options]


def pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def key_value_option(name: str, metavar: str, description: str) -> Option:
    """Define a repeatable ``NAME=VALUE`` option."""
    return option(
        name, type=pair, action="append", default=[], metavar=metavar, help=description
    )


COMMON = combine_options(
    key_value_option("--conf", "KEY=VALUE", "a Spark setting"),
    option(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    ),
)
WAREHOUSE = option(
    "--warehouse", required=True, help="where the jobs keep their tables"
)
DATA = combine_options(
    option(
        "--data",
        required=True,
        help="the raw tables: a folder, catalog:<db> or a JDBC URL",
    ),
    key_value_option(
        "--jdbc",
        "TABLE.OPTION=VALUE",
        "a JDBC option, such as the column to read in parts by",
    ),
)
SELECTION = combine_options(
    option(
        "--category", default=Selection.category, help="the category of the targets"
    ),
    option(
        "--top-n", type=int, default=Selection.top_n, help="how many targets to keep"
    ),
    option(
        "--entity-type",
        type=int,
        default=Selection.entity_type,
        help="the targets' tag",
    ),
)
SUMMARIES = combine_options(
    option(
        "--summary-api",
        metavar="URL",
        help="a wiki's api.php (default: recorded summaries)",
    ),
    option(
        "--user-agent", default="pagejury", help="how to introduce oneself to that wiki"
    ),
    option(
        "--lookups", type=int, default=4, help="how many summaries to fetch at once"
    ),
)
JUDGE = combine_options(
    option("--model", required=True, help="the model's name"),
    option(
        "--model-url",
        required=True,
        help="an Ollama server that the executors can reach",
    ),
    option(
        "--prompts",
        required=True,
        type=Path,
        help="YAML: system and task per dimension",
    ),
    option(
        "--dimension",
        action="append",
        help="a dimension to judge (default: all of the file)",
    ),
    option(
        "--max-tokens", type=int, default=Model.max_tokens, help="the longest answer"
    ),
    option(
        "--timeout",
        type=float,
        default=Model.timeout_s,
        help="seconds to wait for an answer",
    ),
    option(
        "--flag-index",
        type=int,
        default=Model.flag_index,
        help="the flag's token, from 0",
    ),
    option(
        "--pause",
        type=float,
        default=0.5,
        help="seconds that a caller waits after a call",
    ),
    option("--concurrency", type=int, default=1, help="how many calls to make at once"),
    option(
        "--calls-per-commit",
        type=int,
        default=Judge.calls_per_commit,
        help="calls per save",
    ),
)
STORE = combine_options(
    option(
        "--initial",
        metavar="LOCATION",
        help="holds a table 'verdicts' to start a new store",
    ),
    option(
        "--by-dimension",
        action="store_true",
        help="keep a verdict per title and dimension",
    ),
)


class CommandRegistry:
    """Decorator that registers a function as a subcommand, using its name and docstring."""

    def __init__(self) -> None:
        self._handlers: list[tuple[Handler, Sequence[Option]]] = []

    def __call__(self, *options: Option) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._handlers.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        for handler, options in self._handlers:
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(handler=handler)
            combine_options(*options, COMMON)(parser)


def warehouse(spark: SparkSession, args: Args) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def build_inputs(spark: SparkSession, args: Args) -> Inputs:
    jdbc_options: dict[str, dict[str, str]] = {}
    for name, value in args.jdbc:
        table, _, key = name.partition(".")
        jdbc_options.setdefault(table, {})[key] = value
    return Inputs(spark, args.data, jdbc_options)


def build_selection(args: Args) -> Selection:
    return Selection(args.category, args.top_n, args.entity_type)


def build_summary_service(spark: SparkSession, args: Args) -> SummaryService:
    if args.summary_api is None:
        return build_inputs(spark, args).summary_service()
    fetcher_factory = partial(MediaWikiFetcher, args.summary_api, args.user_agent)
    return live_summary_service(fetcher_factory, args.lookups)


def judge(args: Args) -> Judge:
    prompts = yaml.safe_load(args.prompts.read_text(encoding="utf-8"))
    if unknown := set(args.dimension or ()) - set(prompts):
        raise SystemExit(
            f"{args.prompts} has no prompts for {', '.join(sorted(unknown))}"
        )
    model = Model(
        args.model,
        partial(OllamaBackend, args.model_url),
        max_tokens=args.max_tokens,
        timeout_s=args.timeout,
        pause_s=args.pause,
        concurrency=args.concurrency,
        flag_index=args.flag_index,
    )
    selected_prompts = {
        name: Prompt(**prompts[name]) for name in args.dimension or prompts
    }
    return Judge(model, selected_prompts, args.calls_per_commit)


def store(spark: SparkSession, args: Args) -> VerdictStore:
    initial_df = (
        Warehouse(spark, args.initial).read(schemas.VERDICTS) if args.initial else None
    )
    keys = BY_TITLE_AND_DIMENSION if args.by_dimension else BY_TITLE
    return VerdictStore(warehouse(spark, args), initial_df, keys)
