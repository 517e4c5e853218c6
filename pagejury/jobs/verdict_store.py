"""Storage for current verdicts, backed by the warehouse or a serving database."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.functions.hashing import surrogate_id
from pagejury.operators.upsert import get_upsert_changes
from pagejury.sources.database import ConnectionFactory, upsert_rows
from pagejury.sources.tables import Table
from pagejury.sources.warehouse import Warehouse

BY_TITLE = ("title",)
BY_TITLE_AND_DIMENSION = ("title", "dimension")

# Version ordering shared by all writers: timestamp, then reply log position, then page.
_VERSION_COLUMNS = ("replied_at", "reply_id", "page_id", "page_title", "dimension")


def now() -> Column:
    """Return the current UTC timestamp as a literal, so all tasks see the same value."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


class VerdictStore:
    """A table with one verdict per key, seeded from ``initial``.

    When keyed by title alone, verdicts in different dimensions overwrite each other. Each row
    records its timestamp and source reply or page to prevent stale updates from any job.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        initial: DataFrame | None = None,
        keys: Sequence[str] = BY_TITLE,
        name: str | None = None,
    ) -> None:
        name = name or f"verdicts_by_{'_and_'.join(keys)}"
        self.keys = tuple(keys)
        self._table = warehouse.keyed(schemas.VERDICT_STORE.named(name), keys, initial)

    def read(self) -> DataFrame:
        return self._table.read().select(schemas.VERDICTS.columns)

    def upsert(self, verdicts: DataFrame) -> None:
        """Commit the latest verdict per key. A missing ``replied_at`` column defaults to now."""
        current = self._table.read()
        if "replied_at" not in verdicts.columns:
            verdicts = verdicts.withColumn("replied_at", now())
        aligned = verdicts.unionByName(current.limit(0), allowMissingColumns=True)
        updates = aligned.select(current.columns)
        self._table.commit(
            get_upsert_changes(
                current, updates, _VERSION_COLUMNS, self.keys, _supersedes
            )
        )

    def read_with_changes(self) -> DataFrame:
        """Read all verdicts, marked ``inserted``, ``updated`` or ``kept`` by the last commit."""
        in_last_commit = F.col("version") == self._table.version()
        change_kind = F.when(in_last_commit, F.col("change_kind")).otherwise("kept")
        verdicts = self._table.read()
        return verdicts.select(
            *schemas.VERDICTS.columns, change_kind.alias("change_kind")
        )


@dataclass(frozen=True)
class ServingDatabase:
    """A database of verdicts keyed by title, read via ``table`` and written via ``connect``."""

    table: Table
    connect: ConnectionFactory

    def read(self) -> DataFrame:
        return self.table.read()

    def upsert(self, verdicts: DataFrame) -> None:
        """Upsert the verdicts, which must be unique by title."""
        rows = verdicts.withColumn("id", surrogate_id(*BY_TITLE)).select(
            self.table.spec.columns
        )
        upsert_rows(rows, self.connect, self.table.spec.name, BY_TITLE)


def _supersedes(update: Column, stored: Column) -> Column:
    """Check whether ``update`` replaces ``stored``, normally when its version is equal or later.

    Two exceptions apply between the jobs' own model calls (null ``reply_id``). An update to the
    same page and dimension always applies, so a reverted page regains its earlier reply. Pages
    without ids that share a title are ranked by name, so arrival order does not matter.
    """
    are_direct_calls = update["reply_id"].isNull() & stored["reply_id"].isNull()
    same_id = are_direct_calls & update["page_id"].eqNullSafe(stored["page_id"])
    same_name = update["page_title"] == stored["page_title"]
    name_sorts_later = update["page_title"] > stored["page_title"]
    return (
        F.when(same_id & same_name & (update["dimension"] == stored["dimension"]), True)
        .when(same_id & update["page_id"].isNull() & ~same_name, name_sorts_later)
        .otherwise(update >= stored)
    )
