"""Token issuance requests for subjects, which are accepted only while the token supply is zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.functions.amounts import AMOUNT_TYPE, is_amount
from pagejury.operators.ledger import SINGLE_TOKEN
from pagejury.operators.skew import skew_join


def issue_requests(log: DataFrame) -> DataFrame:
    """Return distinct requests. Invalid ones get null ``token_id``, ``recipient`` and ``amount``."""
    is_valid = (
        f"recipient IS NOT NULL AND {SINGLE_TOKEN} IS NOT NULL "
        f"AND array_size(amounts) = 1 AND {is_amount('get(amounts, 0)')}"
    )
    validated = log.filter("kind = 'request'").selectExpr(
        "*", f"{is_valid} AS is_valid"
    )
    requests = validated.selectExpr(
        "seq",
        "logged_at",
        "subject",
        f"if(is_valid, {SINGLE_TOKEN}, NULL) AS token_id",
        "if(is_valid, lower(recipient), NULL) AS recipient",
        f"if(is_valid, try_cast(get(amounts, 0) AS {AMOUNT_TYPE}), NULL) AS amount",
    )
    return requests.distinct()


def decide_first_issuance(requests: DataFrame, supply: DataFrame) -> DataFrame:
    """Add ``supply_before`` and ``decision``, evaluating each token's requests in ``seq`` order.

    Only a token's first request for a positive amount can change its supply. An aggregation finds
    that request, which avoids sorting a hot token's requests or moving them to one partition.
    """
    valid_requests = requests.filter("token_id IS NOT NULL")
    in_circulation = supply.filter("NOT supply <=> 0").selectExpr(
        "token_id", "supply", "true AS circulates"
    )
    token_summary = (
        valid_requests.filter("amount > 0")
        .unionByName(in_circulation, allowMissingColumns=True)
        .groupBy("token_id")
        .agg(
            F.max("circulates").alias("circulates"),
            F.max("supply").alias("opening_supply"),
            F.min("seq").alias("first_seq"),
            F.min_by("amount", "seq").alias("first_amount"),
        )
    )
    supply_before = (
        F.when(F.col("circulates"), F.col("opening_supply"))
        .when(F.col("seq") > F.col("first_seq"), F.col("first_amount"))
        .otherwise(0)
    )
    decisions = skew_join(
        valid_requests, token_summary, ["token_id"], spread_by="seq", how="left"
    ).select(
        *requests.columns,
        supply_before.alias("supply_before"),
        F.when(supply_before == 0, "accepted").otherwise("rejected").alias("decision"),
    )
    invalid_requests = requests.filter("token_id IS NULL").withColumn(
        "decision", F.lit("invalid")
    )
    return decisions.unionByName(invalid_requests, allowMissingColumns=True)


def as_mints(decisions: DataFrame) -> DataFrame:
    """Convert accepted requests to mint movements."""
    return decisions.filter("decision = 'accepted'").selectExpr(
        "seq",
        "0 AS entry_no",
        "logged_at",
        "CAST(NULL AS STRING) AS sender",
        "recipient",
        "token_id",
        "amount",
    )
