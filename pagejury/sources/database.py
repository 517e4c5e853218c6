"""Database upserts, which Spark's JDBC writer does not support."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row

# Opens a DB-API connection that accepts ``%s`` placeholders, as PostgreSQL drivers do.
ConnectionFactory = Callable[[], Any]

ROWS_PER_TRANSACTION = 1000


def upsert_rows(
    df: DataFrame,
    connect: ConnectionFactory,
    table: str,
    keys: Sequence[str],
    num_connections: int = 4,
) -> None:
    """Upsert rows from the executors. On conflict, update all non-key columns except ``id``.

    Each key is written by a single connection. Writes are idempotent, so task retries are safe.
    """
    update_columns = [
        _quote_identifier(name) for name in df.columns if name not in ("id", *keys)
    ]
    statement = (
        f"INSERT INTO {'.'.join(map(_quote_identifier, table.split('.')))} "
        f"({', '.join(map(_quote_identifier, df.columns))}) "
        f"VALUES ({', '.join(['%s'] * len(df.columns))}) "
        f"ON CONFLICT ({', '.join(map(_quote_identifier, keys))}) "
        f"DO UPDATE SET {', '.join(f'{name} = excluded.{name}' for name in update_columns)}"
    )

    def upsert_partition(partition: Iterator[Row]) -> None:
        with closing(connect()) as connection:
            while batch := [
                tuple(row) for row in islice(partition, ROWS_PER_TRANSACTION)
            ]:
                connection.cursor().executemany(statement, batch)
                connection.commit()

    df.repartition(num_connections, *keys).foreachPartition(upsert_partition)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
