"""Point-in-time queries over the token ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagejury.functions.amounts import (
    from_limbs,
    to_limbs,
    negate_amount,
    sign_of_limbs,
)
from pagejury.operators.ledger import SINGLE_TOKEN, flatten_transfers, explode_legs
from pagejury.operators.ordering import OrderedGroups
from pagejury.operators.skew import skew_join, split_hot_keys
from pagejury.scratch import pin

POSITION_KEY = ["account", "token_id"]
MOVEMENTS_PER_TASK = 100_000


def find_overdrafts(movements: DataFrame) -> DataFrame:
    """Find accounts whose token balance ever goes negative, which indicates missing log rows."""
    legs = explode_legs(movements).filter("account IS NOT NULL")
    running_balances = _with_running_balance(
        legs.select(*POSITION_KEY, "seq", "change")
    )
    positions = running_balances.groupBy(*POSITION_KEY).agg(
        F.expr("min(seq) FILTER (WHERE is_overdrawn) AS first_seq"),
        F.expr("min_by(balance, seq) FILTER (WHERE is_overdrawn) AS first_balance"),
        F.expr(
            "if(any(is_overdrawn AND balance IS NULL), NULL, min(balance)) AS lowest_balance"
        ),
        F.expr("max_by(balance, seq) AS final_balance"),
    )
    return positions.filter("first_seq IS NOT NULL")


def holdings_at_request(log: DataFrame) -> DataFrame:
    """Return the recipient's ``balance`` and the token's ``supply`` just before each request.

    This is an as-of join implemented as a union. Each request adds two zero-change probe rows, one
    for its recipient and one for the null account, which pick up the running sums at that point.
    """
    probes = pin(
        log.filter("kind = 'request'")
        .selectExpr("seq", "lower(recipient) AS asker", f"{SINGLE_TOKEN} AS token_id")
        .dropna()
        .distinct()
        .selectExpr(
            "seq",
            "token_id",
            "explode(array(asker, NULL)) AS account",
            "true AS is_probe",
        )
    )
    # Filter out unrequested positions by hash. A collision adds work but cannot change the result.
    position_hash = F.xxhash64(*POSITION_KEY).alias("position")
    changes = explode_legs(flatten_transfers(log)).select(
        *POSITION_KEY, "seq", "change", position_hash
    )
    matched_changes = skew_join(
        changes, probes.select(position_hash).distinct(), ["position"], spread_by="seq"
    )
    holdings = (
        _with_running_balance(
            matched_changes.unionByName(probes, allowMissingColumns=True)
        )
        .filter("is_probe")
        .groupBy("seq", "token_id")
        .agg(
            F.expr("max(account) AS account"),
            F.expr("max(balance) FILTER (WHERE account IS NOT NULL) AS balance"),
            F.expr(
                f"max({negate_amount('balance')}) FILTER (WHERE account IS NULL) AS supply"
            ),
        )
    )
    return holdings.select("seq", "account", "token_id", "balance", "supply")


def daily_history(movements: DataFrame) -> DataFrame:
    """Compute the amounts moved, closing supply and holder count per token and active day.

    A non-hot token's movements are shuffled once, to the task that computes its entire history.
    Hot tokens are pre-aggregated by day before each window, so the number of days bounds the size
    of their window partitions.
    """
    hot_movements, regular_movements = split_hot_keys(
        pin(movements), "token_id", MOVEMENTS_PER_TASK
    )
    change_sums = _limb_sums({"change": _limb_column_names("change")})
    daily_account_changes = (
        _dated_changes(hot_movements)
        .groupBy(*POSITION_KEY, "ledger_date", "flow")
        .agg(*change_sums)
    )
    hot_changes = (
        _with_holder_deltas(daily_account_changes)
        .groupBy("token_id", "ledger_date", "flow")
        .agg(*change_sums, F.sum("new_holders").alias("new_holders"))
    )
    regular_changes = _with_holder_deltas(_dated_changes(regular_movements))
    return _aggregate_by_token_and_day(regular_changes).unionByName(
        _aggregate_by_token_and_day(hot_changes)
    )


def _dated_changes(movements: DataFrame) -> DataFrame:
    """Return each leg's date and its change as limbs. ``flow`` is set on one leg per movement."""
    flow = """
        CASE WHEN account IS NULL THEN if(sent IS NULL, 'burned', 'minted')
             WHEN between_accounts AND sent IS NULL THEN 'transferred' END"""
    return explode_legs(movements).selectExpr(
        *POSITION_KEY,
        "to_date(logged_at) AS ledger_date",
        f"{flow} AS flow",
        *(
            f"{limb} AS {column}"
            for limb, column in zip(to_limbs("change"), _limb_column_names("change"))
        ),
    )


def _with_holder_deltas(changes: DataFrame) -> DataFrame:
    """Add the ``new_holders`` delta and keep rows with a ``flow`` or a non-zero delta.

    The delta is 1 or -1 on one row of each day that an account starts or stops holding the token.
    """
    # Rows with the same date are window peers, so each gets that day's closing balance as its sum.
    account_window = "OVER (PARTITION BY token_id, account ORDER BY ledger_date)"
    sign = sign_of_limbs(
        *(f"sum({limb}) {account_window}" for limb in _limb_column_names("change"))
    )
    return (
        changes.selectExpr("*", f"int(account IS NOT NULL AND {sign} > 0) AS has")
        .selectExpr("*", f"has - lag(has, 1, 0) {account_window} AS new_holders")
        .filter("flow IS NOT NULL OR new_holders <> 0")
    )


def _aggregate_by_token_and_day(changes: DataFrame) -> DataFrame:
    """Aggregate changes to one history row per token and day, using a single sort and window."""
    cumulative_window = "OVER (PARTITION BY token_id ORDER BY ledger_date)"
    daily_window = "OVER (PARTITION BY token_id ORDER BY ledger_date RANGE CURRENT ROW)"

    def sum_changes(condition: str, window: str) -> str:
        sums = (
            f"sum(if({condition}, {limb}, NULL)) {window}"
            for limb in _limb_column_names("change")
        )
        return from_limbs(*sums)

    # Mints and burns are posted to the null account, whose balance is the negated supply.
    amounts = {
        "minted": negate_amount(sum_changes("flow = 'minted'", daily_window)),
        "burned": sum_changes("flow = 'burned'", daily_window),
        "transferred": sum_changes("flow = 'transferred'", daily_window),
        "closing_supply": negate_amount(
            sum_changes("flow IN ('minted', 'burned')", cumulative_window)
        ),
    }
    daily_totals = changes.selectExpr(
        "token_id",
        "ledger_date",
        *(f"{amount} AS {name}" for name, amount in amounts.items()),
        f"sum(new_holders) {cumulative_window} AS holder_count",
        f"row_number() {cumulative_window} = rank() {cumulative_window} AS opens_day",
    )
    return daily_totals.filter("opens_day").drop("opens_day")


def _limb_column_names(name: str) -> tuple[str, str]:
    return f"{name}_high", f"{name}_low"


def _limb_sums(amounts: dict[str, tuple[str, str]]) -> list[Column]:
    """Sum each pair of limbs into the columns named by ``_limb_column_names``."""
    return [
        F.expr(f"sum({limb}) AS {column}")
        for name, limbs in amounts.items()
        for limb, column in zip(limbs, _limb_column_names(name))
    ]


def _with_running_balance(changes: DataFrame) -> DataFrame:
    """Add the position's running ``balance`` and ``is_overdrawn`` flag after each ``seq``."""
    high, low = map(F.expr, to_limbs("change"))
    running_sums = OrderedGroups.of(changes, POSITION_KEY, ["seq"]).with_running_sums(
        high=high, low=low
    )
    return running_sums.rows.selectExpr(
        "*",
        f"{from_limbs('high', 'low')} AS balance",
        f"{sign_of_limbs('high', 'low')} < 0 AS is_overdrawn",
    )
