"""Load the token log and process its issuance requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.operators import ledger
from pagejury.operators.issuance import as_mints, decide_first_issuance, issue_requests
from pagejury.scratch import pin
from pagejury.sources.warehouse import Warehouse


def load_ledger(warehouse: Warehouse, log: DataFrame) -> DataFrame:
    """Append new movements to the movements table and invalid transfers to the rejects table."""
    warehouse.table(schemas.REJECTED_TRANSFERS).append_new(
        ledger.rejected_transfers(log), ["seq"]
    )
    movements = ledger.flatten_transfers(log)
    return warehouse.table(schemas.MOVEMENTS).append_new(movements, ["seq", "entry_no"])


def rebuild_balances(warehouse: Warehouse, movements: DataFrame) -> DataFrame:
    """Overwrite the account balances table that serves lookups."""
    balances = ledger.compute_positions(movements).filter("account IS NOT NULL")
    return warehouse.table(schemas.ACCOUNT_BALANCES).replace(balances)


def compute_opening_supplies(log: DataFrame) -> DataFrame:
    """Return the ``supply`` of each token in circulation after the log's settled transfers."""
    supplies = ledger.total_supply(ledger.flatten_transfers(log))
    return pin(supplies.filter("NOT supply <=> 0").select("token_id", "supply"))


def decide_requests(
    warehouse: Warehouse, requests: DataFrame, opening: DataFrame
) -> DataFrame:
    """Log a decision for each pending request and return all decisions.

    Decisions are immutable. A token issued by a previous decision counts as circulating
    even if it is not yet in the ``opening`` supplies.
    """
    decision_log = warehouse.log(schemas.ISSUE_DECISIONS)
    pending, supply = pin(requests), opening
    if batch_ids := decision_log.ids():
        pending, supply = _get_pending_requests(
            decision_log.read(batch_ids), pending, opening
        )
    decision_log.append(decide_first_issuance(pending, supply))
    return decision_log.read().drop("batch")


def issue_tokens(warehouse: Warehouse, log: DataFrame) -> DataFrame:
    """Process queued requests, writing accepted ones as mints and rejected ones to a report."""
    decisions = decide_requests(
        warehouse, issue_requests(log), compute_opening_supplies(log)
    )
    warehouse.table(schemas.ISSUED_MINTS).replace(as_mints(decisions))
    warehouse.table(schemas.REJECTED_REQUESTS).replace(
        decisions.filter("decision = 'rejected'")
    )
    return decisions


def _get_pending_requests(
    history: DataFrame, requests: DataFrame, opening: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized ``requests`` not decided in ``history``, and their tokens' supplies.

    The history is filtered to the ``seq`` range and tokens of these requests before joining.
    """
    min_seq, max_seq = requests.agg(F.min("seq"), F.max("seq")).first()
    history_in_range = history.filter(
        F.col("seq").between(F.lit(min_seq), F.lit(max_seq))
    )
    pending = pin(requests.join(history_in_range, "seq", "left_anti"))
    token_ids = pending.select("token_id").distinct()
    issued = (
        as_mints(history)
        .filter("amount > 0")
        .selectExpr("token_id", "amount AS supply")
    )
    opening, issued = (
        df.join(token_ids, "token_id", "left_semi") for df in (opening, issued)
    )
    return pending, opening.unionByName(issued.join(opening, "token_id", "left_anti"))
