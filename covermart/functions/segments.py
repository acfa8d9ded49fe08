"""Customer tenure, age bands, VIP tiers and the new-customer flag."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from covermart.rules import NOT_VIP, VIP_TIERS, VipTier


def tenure() -> Column:
    """Return the customer's tenure in years: current age minus age at first policy issue."""
    return expr("try_subtract(cur_age, frst_iss_age)")


def age_band(years: int = 10) -> Column:
    """Return the age band's lower bound as a string model feature. Ages 60+ share one band."""
    band = f"string(least(cur_age, 60) div {years} * {years})"
    return expr(f"if(cur_age BETWEEN 0 AND 110, {band}, 'unknown')")


def vip_category(
    ape_col: str = "tot_ape",
    years: str = "tenure",
    tiers: Sequence[VipTier] = VIP_TIERS,
) -> Column:
    """Return the highest VIP tier the customer qualifies for by in-force premium and tenure."""

    def build_when_clause(tier: VipTier) -> str:
        tenure_condition = (
            "" if tier.min_tenure is None else f" AND {years} >= {tier.min_tenure}"
        )
        return f"WHEN {ape_col} >= {tier.min_ape}{tenure_condition} THEN {tier.label!r}"

    return expr(f"CASE {' '.join(map(build_when_clause, tiers))} ELSE {NOT_VIP!r} END")


def new_customer_flag(
    sale_date_col: str, first_issue_col: str = "frst_iss_dt"
) -> Column:
    """Return ``N`` if the client's first policy predates the sale date, otherwise ``Y``."""
    return expr(f"if({first_issue_col} < {sale_date_col}, 'N', 'Y')")
