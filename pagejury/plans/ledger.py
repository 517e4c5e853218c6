"""Queries on the token ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagejury import schemas
from pagejury.jobs import ledger as ledger_jobs
from pagejury.operators import ledger, ledger_history
from pagejury.plans.inputs import Inputs
from pagejury.sources.warehouse import Warehouse


def load_token_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the exported transfers and store one movement per (token, amount) entry."""
    log = Inputs(spark, data_dir).read(schemas.LEDGER_LOG)
    return ledger_jobs.load_ledger(Warehouse.at(spark, out_dir), log)


def issue_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process queued issuance requests, issuing a token only while its supply is zero."""
    log = Inputs(spark, data_dir).read(schemas.LEDGER_LOG)
    return ledger_jobs.issue_tokens(Warehouse.at(spark, out_dir), log).drop(
        "logged_at", "subject"
    )


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance per account and token."""
    return ledger.balances(Inputs(spark, data_dir).movements())


def lookup_balances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild stored balances and look up the requested (account, token) pairs, defaulting to 0."""
    inputs = Inputs(spark, data_dir)
    balances = ledger_jobs.rebuild_balances(
        Warehouse.at(spark, out_dir), inputs.movements()
    )
    return ledger.look_up_balances(inputs.read(schemas.BALANCE_LOOKUPS), balances)


def token_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's supply as minted minus burned."""
    return ledger.total_supply(Inputs(spark, data_dir).movements())


def ledger_overdrafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose running balance goes negative, indicating missing rows in the export."""
    return ledger_history.find_overdrafts(Inputs(spark, data_dir).movements())


def daily_token_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily movement totals, supply and holder count per token."""
    return ledger_history.daily_history(Inputs(spark, data_dir).movements())


def holdings_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipient's balance and the token's supply as of each issuance request."""
    return ledger_history.holdings_at_request(
        Inputs(spark, data_dir).read(schemas.LEDGER_LOG)
    )


def reconcile_tokens_with_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flagged subjects without a token, and tokens whose subject is not flagged."""
    inputs = Inputs(spark, data_dir)
    return ledger.reconcile_with_verdicts(
        inputs.read(schemas.LEDGER_LOG), inputs.verdicts()
    )
