"""Expressions that select the applicable margin for a sale."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from covermart import rules
from covermart.functions.codes import to_sql_list
from covermart.rules import Valuation


def margin_route(valuation: Valuation) -> Column:
    """Return the channel whose margin applies, by location if present, else by channel code."""
    channels_by_route = {
        "banca_other_banks": valuation.bank_channels,
        "other_channel_affinity": rules.AFFINITY_CHANNELS,
        "agency": rules.AGENCY_CHANNELS,
        "dmtm": rules.DMTM_CHANNELS,
        "mi": rules.MI_CHANNELS,
    }
    channel_conditions = {
        route: f"dist_chnl_cd IN {to_sql_list(codes)}"
        for route, codes in channels_by_route.items()
    }
    location_conditions = {
        "agency": f"dist_chnl_cd IN {to_sql_list(valuation.overriding_channels)}"
    } | {
        route: f"{valuation.bank_location} LIKE '{prefix}%'"
        for prefix, route in rules.PARTNER_BANK_ROUTES.items()
    }
    return expr(
        f"if({valuation.location} IS NULL, {_route_case_sql(channel_conditions)}, {_route_case_sql(location_conditions)})"
    )


def margins_by_route() -> Column:
    """Combine a rate table's margin columns into one map from route to margin.

    Joins then carry one column instead of seven, which keeps their generated code small enough
    for the JVM to compile.
    """
    map_entries = ", ".join(
        f"'{route}', nbv_margin_{route}" for route in rules.MARGIN_ROUTES
    )
    return expr(f"map({map_entries})")


def route_margin(valuation: Valuation, *map_cols: str) -> Column:
    """Return the first non-null margin for ``route`` across the maps. MI uses a fixed margin."""
    lookups = ", ".join(f"{column}[route]" for column in map_cols)
    mi_margin = f"cast({valuation.mi_margin} AS decimal(16,14))"
    return expr(f"if(route = 'mi', {mi_margin}, coalesce({lookups}))")


def _route_case_sql(conditions: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN {cond} THEN '{route}'" for route, cond in conditions.items()
    )
    return f"CASE {branches} ELSE 'other_channel' END"
