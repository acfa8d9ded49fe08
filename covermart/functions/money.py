"""Exact decimal arithmetic for premiums and other amounts. Ties are rounded away from zero."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from covermart.rules import INSTALMENTS_BY_MODE

MONEY = "decimal(28,2)"

_MODE_MONTHS = (
    r"if(pmt_mode RLIKE r'\A\s*[+-]?\d+\s*\z', try_cast(pmt_mode AS int), NULL)"
)
# A high-precision divisor makes Spark keep enough scale that only the final cast rounds.
_ANNUAL_PREMIUM = f"cast(try_divide(mode_prem * 12, cast({_MODE_MONTHS} AS decimal(14,0))) AS decimal(24,6))"


def mode_months() -> Column:
    """Return the months between instalments, or null if the payment mode is not an integer."""
    return expr(_MODE_MONTHS)


def annual_premium() -> Column:
    """Annualize the premium to six decimals; null if the payment mode is malformed or zero."""
    return expr(_ANNUAL_PREMIUM)


def reported_premium(scale: int = 2) -> Column:
    """Return the annual premium rounded to ``scale`` decimal places for reporting."""
    return expr(f"cast({_ANNUAL_PREMIUM} AS decimal(28,{scale}))")


def upsell_ape() -> Column:
    """Return the annual premium equivalent (APE), converted from thousands to currency units.

    Unrecognized payment modes default to monthly.
    """
    branches = " ".join(
        f"WHEN '{mode}' THEN {n}" for mode, n in INSTALMENTS_BY_MODE.items()
    )
    return expr(
        f"cast(mode_prem * 1000 * CASE pmt_mode {branches} ELSE 12 END AS {MONEY})"
    )


def business_value(amount_col: str, margin_col: str = "margin") -> Column:
    """Multiply the amount by the margin, rounding once to two decimal places.

    Spark keeps the product's full scale of 20 only if its precision fits in 38 digits, so the
    amount is downcast first. Amounts with more than 15 integer digits are multiplied as they are.
    """
    exact_product = f"try_cast({amount_col} AS decimal(21,6)) * {margin_col}"
    return expr(
        f"coalesce(cast({exact_product} AS {MONEY}), cast({amount_col} * {margin_col} AS {MONEY}))"
    )


def total(amount_sql: str) -> Column:
    """Sum an amount over a group, ignoring nulls. Return 0 if there are no non-null values."""
    return expr(f"coalesce(cast(sum({amount_sql}) AS {MONEY}), 0)")
