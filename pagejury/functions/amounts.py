"""Exact arithmetic on token amounts. Functions take and return Spark SQL expression strings.

An amount may use all 38 digits of a Spark decimal, so depending on row order, a plain sum can
overflow even when the final result fits. Amounts are therefore summed as two limbs,
``high * 10**24 + low``, which leaves headroom for 10**14 rows. The result is null only if the
final value overflows.
"""

from __future__ import annotations

AMOUNT_TYPE = "decimal(38,0)"

_LIMB_BASE = f"{10**24}BD"
_MAX_HIGH_LIMB = 10**14 - 1


def is_amount(text: str) -> str:
    """Check whether a string is an unsigned integer of at most 38 digits. False for null."""
    return f"((length({text}) BETWEEN 1 AND 38 AND btrim({text}, '0123456789') = '') IS TRUE)"


def negate_amount(amount: str) -> str:
    """Negate by subtraction, because Spark's unary minus and ``abs`` keep only 34 digits."""
    return f"(0 - {amount})"


def to_limbs(amount: str) -> tuple[str, str]:
    """Split into high and low limbs. Small amounts skip the division and get a null high limb."""
    is_large = f"{amount} > {_LIMB_BASE} OR {amount} < -{_LIMB_BASE}"
    high = f"if({is_large}, CAST({amount} DIV {_LIMB_BASE} AS {AMOUNT_TYPE}), NULL)"
    return high, f"if({is_large}, {amount} % {_LIMB_BASE}, {amount})"


def from_limbs(high: str, low: str) -> str:
    """Combine summed limbs into an amount, treating null limbs as 0. Null beyond 38 digits."""
    low = f"coalesce({low}, 0)"
    # The high limb may overflow even if the total fits, so add its excess to the low limb first.
    clamped = f"greatest(least({high}, {_MAX_HIGH_LIMB}), -{_MAX_HIGH_LIMB})"
    remainder = f"try_add(try_multiply({high} - {clamped}, {_LIMB_BASE}), {low})"
    return f"if({high} <> 0, try_add(try_multiply({clamped}, {_LIMB_BASE}), {remainder}), {low})"


def sign_of_limbs(high: str, low: str) -> str:
    """Return the sign of the combined limbs, even if the amount itself overflows."""
    return f"signum(coalesce({from_limbs(high, low)}, {high}))"


def exact_sum(amount: str) -> str:
    """Sum the non-null amounts, returning 0 if there are none and null beyond 38 digits."""
    high, low = to_limbs(amount)
    return from_limbs(f"sum({high})", f"sum({low})")
