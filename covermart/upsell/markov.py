"""Attribute conversions to digital plans using Markov chain removal effects."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.operators.joins import lookup_join
from covermart.operators.ordering import add_running_columns
from covermart.operators.sizing import materialize_if_needed
from covermart.plans.purchases import build_purchases
from covermart.sources.book import Book
from covermart.upsell.attribution import count_daily_touches

START = "start"
CONVERTED = "converted"
LOST = "lost"


def count_transitions(purchases_df: DataFrame) -> DataFrame:
    """Count ``origin`` to ``target`` state transitions across all digital buyers' paths.

    A path runs from ``START`` through the plans bought before the client's first upsell to
    ``CONVERTED``. Without an upsell, it runs through all their digital plans to ``LOST``.
    """
    purchases_df = materialize_if_needed(purchases_df)
    conversions_df = (
        count_daily_touches(purchases_df)
        .filter("others > 0 AND touches > 0")
        .groupBy("cli_num")
        .agg(expr("min(issue_date) AS converted_on"))
    )
    touchpoints_df = (
        lookup_join(purchases_df.filter("is_digital"), conversions_df, ["cli_num"])
        .filter("converted_on IS NULL OR issue_date < converted_on")
        .select("cli_num", "issue_date", "pol_num", "plan_code", "converted_on")
    )
    transitions_sql = f"""stack(2,
        nvl(previous_plan_code, '{START}'), plan_code,
        if(position = group_rows, plan_code, NULL), nvl2(converted_on, '{CONVERTED}', '{LOST}')
    ) AS (origin, target)"""
    return (
        add_running_columns(
            touchpoints_df, "cli_num", ["issue_date", "pol_num"], previous=["plan_code"]
        )
        .selectExpr(transitions_sql)
        .filter("origin IS NOT NULL")
        .groupBy("origin", "target")
        .count()
    )


def compute_conversion_probability(
    transitions: Mapping[tuple[str, str], int], removed_state: str | None = None
) -> float:
    """Return the conversion probability from ``START``, treating ``removed_state`` as ``LOST``."""
    states = [
        START,
        *sorted({origin for origin, _ in transitions} - {START, removed_state}),
    ]
    outgoing_totals = [
        sum(n for (origin, _), n in transitions.items() if origin == state)
        for state in states
    ]
    counts = np.array(
        [
            [transitions.get((origin, target), 0) for target in (*states, CONVERTED)]
            for origin in states
        ]
    )
    probabilities = counts / np.array(outgoing_totals)[:, None]
    return float(
        np.linalg.solve(
            np.eye(len(states)) - probabilities[:, :-1], probabilities[:, -1]
        )[0]
    )


def compute_removal_effects(purchases_df: DataFrame) -> DataFrame:
    """Compute each digital plan's removal effect on conversion and its share of the total effect.

    With one state per digital plan, the chain has only a few dozen counts and is solved on the driver.
    """
    transitions = {
        (origin, target): n
        for origin, target, n in count_transitions(purchases_df).collect()
    }
    plans = sorted({origin for origin, _ in transitions} - {START})
    baseline_probability = compute_conversion_probability(transitions) if plans else 0.0
    probabilities_after_removal = np.array(
        [compute_conversion_probability(transitions, plan) for plan in plans]
    )
    if baseline_probability > 0:
        removal_effects = 1 - probabilities_after_removal / baseline_probability
        credit_shares = removal_effects / removal_effects.sum()
    else:
        removal_effects = credit_shares = pa.nulls(len(plans), "float64")
    columns = {
        "plan_code": pa.array(plans, "string"),
        "conversion": np.full(len(plans), baseline_probability),
        "conversion_without": probabilities_after_removal,
        "removal_effect": removal_effects,
        "credit_share": credit_shares,
    }
    return purchases_df.sparkSession.createDataFrame(pa.table(columns))


def upsell_markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the removal effects of the digital plans in ``data_dir``."""
    return compute_removal_effects(build_purchases(Book.from_folder(spark, data_dir)))
