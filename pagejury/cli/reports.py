"""Commands that read the verdict store or run a named query."""

from __future__ import annotations

import inspect
import json
import random

from pyspark.sql import DataFrame, SparkSession

from pagejury import schemas
from pagejury.cli import options
from pagejury.cli.options import DATA, STORE, WAREHOUSE, Args, option, store
from pagejury.operators import ledger, verdicts
from pagejury.operators.search import search_titles
from pagejury.plans import get_named_queries
from pagejury.scratch import pin
from pagejury.sources.json_lines import export_json
from pagejury.sources.warehouse import Warehouse

command = options.CommandRegistry()

DIMENSION = option("--dimension", help="only this dimension")


@command(
    option(
        "term", help="the start of a title; _ is any character and %% any run of them"
    ),
    option("--literal", action="store_true", help="take the term as it is"),
    DIMENSION,
    WAREHOUSE,
    STORE,
)
def search(spark: SparkSession, args: Args) -> DataFrame:
    """Search stored verdicts by title prefix."""
    matches = search_titles(
        store(spark, args).read(), args.term, args.dimension, args.literal
    )
    return verdicts.select_public_columns(matches)


@command(
    option("--seed", type=int, help="make the draw repeatable"),
    DIMENSION,
    WAREHOUSE,
    STORE,
)
def pick(spark: SparkSession, args: Args) -> DataFrame:
    """Sample one flagged verdict per dimension."""
    seed = random.getrandbits(32) if args.seed is None else args.seed
    return verdicts.sample_flagged(store(spark, args).read(), seed, args.dimension)


@command(WAREHOUSE, STORE)
def statistics(spark: SparkSession, args: Args) -> DataFrame:
    """Count the stored verdicts."""
    return verdicts.compute_statistics(store(spark, args).read())


@command(option("folder", help="the folder to write"), WAREHOUSE, STORE)
def export(spark: SparkSession, args: Args) -> None:
    """Export the public fields of the stored verdicts as JSON lines."""
    export_json(verdicts.select_public_columns(store(spark, args).read()), args.folder)


@command(
    option("location", help="a folder, catalog:<db> or a JDBC URL"), WAREHOUSE, STORE
)
def copy_verdicts(spark: SparkSession, args: Args) -> DataFrame:
    """Overwrite the 'verdicts' table with a store snapshot, for named queries and other readers."""
    table = Warehouse(spark, args.location).table(schemas.VERDICTS)
    return table.replace(pin(store(spark, args).read()))


@command(
    option("token", help="the token's id"), option("--account", help="an address"), DATA
)
def holding(spark: SparkSession, args: Args) -> DataFrame:
    """Show a token's supply and an account's balance of that token."""
    return ledger.holding(
        options.build_inputs(spark, args).movements(), args.token, args.account
    )


@command(
    option(
        "name",
        choices=list(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    ),
    options.key_value_option(
        "--set", "PARAMETER=VALUE", "a parameter of the query, such as out_dir"
    ),
    option("--output", help="a new folder for the whole result, as Parquet"),
    option("--data", required=True, help="the raw tables: a folder or catalog:<db>"),
)
def query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a named query over the raw tables."""
    query_fn = get_named_queries()[args.name]
    parameters = dict(list(inspect.signature(query_fn).parameters.items())[2:])
    kwargs = {}
    for name, raw_value in args.set:
        if name not in parameters:
            raise SystemExit(
                f"{args.name} takes {', '.join(parameters) or 'no parameters'}"
            )
        is_string_param = isinstance(parameters[name].default, str | None)
        kwargs[name] = raw_value if is_string_param else json.loads(raw_value)
    result = query_fn(spark, args.data, **kwargs)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return spark.read.schema(result.schema).parquet(args.output)
