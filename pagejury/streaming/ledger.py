"""Streaming jobs that process the token ledger incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagejury import schemas
from pagejury.functions.amounts import negate_amount
from pagejury.jobs.ledger import decide_requests
from pagejury.operators import ledger
from pagejury.operators.issuance import issue_requests
from pagejury.scratch import cached
from pagejury.sources.commits import KeyedTable
from pagejury.sources.warehouse import Warehouse
from pagejury.streaming.runner import start


def get_balance_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of balances per account and token, as of the last micro-batch."""
    return warehouse.keyed(schemas.BALANCES, ["account", "token_id"])


def get_supply_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of supply per minted or burned token, as of the last micro-batch."""
    return warehouse.keyed(schemas.SUPPLIES, ["token_id"])


def stream_balances(
    warehouse: Warehouse, ledger_df: DataFrame, interval: str | None = None
) -> list[StreamingQuery]:
    """Update the balance and supply tables incrementally, and quarantine invalid transfers.

    Spark's state store holds previously seen transfers and the running sums. Each micro-batch
    upserts the new values of the positions it changed, so replays are idempotent.
    """

    def upsert_positions(positions_df: DataFrame, _: int) -> None:
        with cached(positions_df):
            get_balance_table(warehouse).commit(
                positions_df.filter("account IS NOT NULL")
            )
            mint_burn_df = positions_df.filter("account IS NULL")
            supply_df = mint_burn_df.selectExpr(
                "token_id", f"{negate_amount('balance')} AS supply"
            )
            get_supply_table(warehouse).commit(supply_df)

    def write_rejected_transfers(batch_df: DataFrame, _: int) -> None:
        rejected_df = ledger.rejected_transfers(batch_df)
        warehouse.table(schemas.REJECTED_TRANSFERS).append_new(rejected_df, ["seq"])

    updates_df = ledger.compute_positions(ledger.flatten_transfers(ledger_df))
    return [
        start(
            warehouse,
            "balances",
            updates_df,
            upsert_positions,
            interval,
            output_mode="update",
        ),
        start(
            warehouse,
            "rejected_transfers",
            ledger_df,
            write_rejected_transfers,
            interval,
        ),
    ]


def stream_issue_requests(
    warehouse: Warehouse,
    ledger_df: DataFrame,
    opening_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Evaluate incoming issue requests against the fixed opening supplies in ``opening_df``.

    State is kept in the decision log. Unlike keyed streaming state, this avoids sending all
    requests for a hot token to a single task.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        decide_requests(warehouse, issue_requests(batch_df), opening_df)

    return start(warehouse, "issue_requests", ledger_df, process_batch, interval)
