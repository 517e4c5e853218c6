"""Derive movements, balances and supplies from the token ledger's exported log.

A mint has no sender and a burn has no recipient. In double-entry form, the missing side is posted
to the null account, which behaves like any other account. Its balance is the negated supply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagejury.functions.amounts import AMOUNT_TYPE, exact_sum, is_amount, negate_amount
from pagejury.operators.skew import skew_join

# The token ID of a log row that lists exactly one token, otherwise null.
SINGLE_TOKEN = "if(array_size(ids) = 1, lower(get(ids, 0)), NULL)"

_REJECTION_REASON = f"""
    CASE WHEN sender IS NULL AND recipient IS NULL THEN 'no_address'
         WHEN ids IS NULL OR amounts IS NULL THEN 'no_list'
         WHEN size(ids) <> size(amounts) THEN 'uneven_lists'
         WHEN exists(ids, id -> id IS NULL) THEN 'null_id'
         WHEN NOT forall(amounts, amount -> {is_amount("amount")}) THEN 'bad_amount' END"""


def rejected_transfers(log: DataFrame) -> DataFrame:
    """Return distinct invalid transfers with a ``reason``. Transfers are always rejected in full."""
    transfers = log.filter("kind = 'transfer'").selectExpr(
        "*", f"{_REJECTION_REASON} AS reason"
    )
    return transfers.filter("reason IS NOT NULL").distinct()


def flatten_transfers(log: DataFrame) -> DataFrame:
    """Explode each valid transfer into one movement per (token, amount) pair.

    Addresses and token IDs are lowercased. Batch and streaming inputs are both deduplicated on
    ``seq``.
    """
    valid_transfers = log.filter(
        f"kind = 'transfer' AND {_REJECTION_REASON} IS NULL"
    ).dropDuplicates(["seq"])
    entries = valid_transfers.selectExpr(
        "*", "posexplode(arrays_zip(ids, amounts)) AS (entry_no, entry)"
    )
    return entries.selectExpr(
        "seq",
        "entry_no",
        "logged_at",
        "lower(sender) AS sender",
        "lower(recipient) AS recipient",
        "lower(entry.ids) AS token_id",
        f"try_cast(entry.amounts AS {AMOUNT_TYPE}) AS amount",
    )


def explode_legs(movements: DataFrame) -> DataFrame:
    """Split each movement into two legs with ``account``, ``received``, ``sent`` and ``change``."""
    legs = movements.selectExpr(
        "seq",
        "logged_at",
        "token_id",
        "sender IS NOT NULL AND recipient IS NOT NULL AS between_accounts",
        "stack(2, recipient, amount, NULL, sender, NULL, amount) AS (account, received, sent)",
    )
    return legs.selectExpr(
        "*", f"coalesce(received, {negate_amount('sent')}) AS change"
    )


def balances(movements: DataFrame) -> DataFrame:
    """Compute ``received``, ``sent`` and ``balance`` for each (account, token) pair with activity."""
    grouped_legs = (
        explode_legs(movements)
        .filter("account IS NOT NULL")
        .groupBy("account", "token_id")
    )
    return grouped_legs.agg(
        *_exact_sums(received="received", sent="sent", balance="change")
    )


def compute_positions(movements: DataFrame) -> DataFrame:
    """Compute ``balance`` and ``last_seq`` per account and token, including the null account."""
    grouped_legs = explode_legs(movements).groupBy("account", "token_id")
    return grouped_legs.agg(
        *_exact_sums(balance="change"), F.max("seq").alias("last_seq")
    )


def total_supply(movements: DataFrame) -> DataFrame:
    """Compute the total minted, total burned and remaining ``supply`` of each token."""
    flows = movements.selectExpr(
        "token_id",
        "if(sender IS NULL, amount, 0) AS minted",
        "if(recipient IS NULL, amount, 0) AS burned",
    )
    sums = _exact_sums(minted="minted", burned="burned", supply="(minted - burned)")
    return flows.groupBy("token_id").agg(*sums)


def holding(
    movements: DataFrame, token_id: str, account: str | None = None
) -> DataFrame:
    """Return one row with the token's ``supply`` and, if ``account`` is given, its ``balance``.

    Each value is 0 if there are no matching movements.
    """
    legs = explode_legs(movements.filter(F.col("token_id") == token_id.lower())).filter(
        "account IS NOT NULL"
    )
    if account is None:
        return legs.agg(*_exact_sums(supply="change"))
    account_change = F.when(F.col("account") == account.lower(), F.col("change"))
    return legs.withColumn("own", account_change).agg(
        *_exact_sums(supply="change", balance="own")
    )


def look_up_balances(lookups: DataFrame, stored_balances: DataFrame) -> DataFrame:
    """Return ``seen`` and ``balance`` for each ``lookup_id``. Unmatched pairs have a balance of 0.

    Lookups are case-insensitive. The balance is null if the account or token is null.
    """
    join_keys = ["account", "token_id"]
    normalized_lookups = lookups.select(
        "lookup_id", *(F.lower(key).alias(key) for key in join_keys)
    )
    known_balances = stored_balances.select(
        *join_keys, "balance", F.lit(True).alias("seen")
    )
    return skew_join(
        normalized_lookups, known_balances, join_keys, spread_by="lookup_id", how="left"
    ).selectExpr(
        "lookup_id",
        *join_keys,
        "seen IS TRUE AS seen",
        "if(seen OR account IS NULL OR token_id IS NULL, balance, 0) AS balance",
    )


def reconcile_with_verdicts(log: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Find flagged subjects with no supply, and subjects that have a supply but are not flagged."""
    tokens = (
        log.selectExpr("subject", f"{SINGLE_TOKEN} AS token_id").dropna().distinct()
    )
    supplies = total_supply(flatten_transfers(log)).select("token_id", "supply")
    subject_supplies = (
        skew_join(tokens, supplies, ["token_id"], spread_by="subject")
        .groupBy("subject")
        .agg(*_exact_sums(total="supply"), F.expr("every(supply IS NOT NULL) AS fits"))
    )
    subject_verdicts = verdicts.selectExpr(
        "title AS subject", "id AS verdict_id", "canceled"
    )
    finding = """
        CASE WHEN supply <=> 0 THEN if(canceled, 'not_issued', NULL)
             WHEN verdict_id IS NULL THEN 'no_verdict'
             WHEN canceled IS NOT TRUE THEN 'not_flagged' END"""
    return (
        subject_supplies.join(subject_verdicts, "subject", "full")
        .selectExpr(
            "*", "CASE WHEN fits IS NULL THEN 0 WHEN fits THEN total END AS supply"
        )
        .selectExpr("subject", f"{finding} AS finding", "supply", "verdict_id")
        .filter("finding IS NOT NULL")
    )


def _exact_sums(**amounts: str) -> list[Column]:
    return [
        F.expr(f"{exact_sum(amount)} AS {name}") for name, amount in amounts.items()
    ]
