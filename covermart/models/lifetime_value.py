"""Customer lifetime value of digital buyers, measured as new business value (NBV).

Buyers generate value at a rate that depends on their tenure. The rate for each tenure phase is
estimated per day of exposure, so recent buyers contribute only the time they have been observed.
The rates are then projected over each buyer's remaining days.
"""

import math
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.codes import is_valid_sale
from covermart.functions.money import total
from covermart.functions.segments import age_band, new_customer_flag
from covermart.operators.joins import lookup_join
from covermart.plans.customers import get_first_purchases
from covermart.plans.enrichment import get_first_imports, get_owner_links
from covermart.plans.purchases import build_purchases
from covermart.plans.valuation import compute_policy_nbv
from covermart.rules import CLOSING_DATE, REPORT_UPSELL, UPSELL_DAYS
from covermart.sources.book import Book
from covermart.storage.scratch import materialize

# Tenure phases as (exclusive start, inclusive end), in days since the first digital purchase.
PHASES = tuple(pairwise([0, 30, 90, UPSELL_DAYS, 365, 100 * 365]))

SEGMENT = ("plan_code", "new_ind", "age_band")


@dataclass(frozen=True)
class Assumptions:
    """Parameters of the lifetime value projection.

    Attributes:
        horizon_days: Number of days to project beyond the run date.
        discount_rate: Annual discount rate applied to future value.
        attrition_rate: Annual share of buyers who churn permanently.
        credibility_buyers: Number of buyers at which a segment's own rate gets 50% weight.
    """

    horizon_days: int = 20 * 365
    discount_rate: float = 0.08
    attrition_rate: float = 0.10
    credibility_buyers: int = 200

    @property
    def daily_decay(self) -> float:
        """Continuous daily decay rate of future value, combining discounting and attrition."""
        return (math.log1p(self.discount_rate) - math.log1p(-self.attrition_rate)) / 365


def compute_lifetime_values(
    book: Book, run_date: date, assumptions: Assumptions | None = None
) -> DataFrame:
    """Compute each digital buyer's realized and projected NBV from their first digital sale on.

    ``source`` is the partner from that sale's first import. Policies use the report's upsell
    valuation. Co-owned policies are split equally between owners to avoid double counting.
    """
    assumptions = assumptions or Assumptions()
    sales = _get_valued_purchases(book, run_date)
    buyers = _get_buyers(book, sales, run_date)
    phase_cases = " ".join(
        f"WHEN since > {start} THEN {start}" for start, _ in reversed(PHASES)
    )
    phase_nbv = materialize(
        lookup_join(sales.drop("plan_code"), buyers, ["cli_num"], "inner")
        .withColumn("since", expr("datediff(issue_date, start_date)"))
        .filter("since >= 0")
        .groupBy("cli_num", *SEGMENT, expr(f"CASE {phase_cases} END AS phase"))
        .agg(expr("sum(nbv) AS nbv"))
    )
    realized_nbv = phase_nbv.groupBy("cli_num").agg(total("nbv").alias("realized_nbv"))
    rates = materialize(_estimate_phase_rates(buyers, phase_nbv, assumptions))
    return (
        lookup_join(buyers.join(realized_nbv, "cli_num"), rates, SEGMENT, like=buyers)
        .withColumn("projected_nbv", expr(_projection_sql(assumptions)))
        .selectExpr(
            "cli_num",
            "source",
            "plan_code",
            "new_ind",
            "start_date",
            "realized_nbv",
            "projected_nbv",
            "realized_nbv + projected_nbv AS lifetime_nbv",
        )
    )


def average_values_by_partner(buyers: DataFrame) -> DataFrame:
    """Average the lifetime values per partner, split by new and returning customers."""
    return buyers.groupBy(expr("lower(trim(source)) AS partner"), "new_ind").agg(
        expr("count(*) AS buyers"),
        expr("avg(double(realized_nbv)) AS mean_realized_nbv"),
        expr("avg(projected_nbv) AS mean_projected_nbv"),
        expr("avg(lifetime_nbv) AS mean_lifetime_nbv"),
    )


def digital_buyer_lifetime_value(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return the realized, projected and lifetime value of each digital buyer in ``data_dir``."""
    return compute_lifetime_values(Book.from_folder(spark, data_dir), run_date)


def partner_customer_value(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return mean customer lifetime value per partner, i.e. the break-even acquisition cost."""
    return average_values_by_partner(
        digital_buyer_lifetime_value(spark, data_dir, run_date)
    )


def _get_valued_purchases(book: Book, run_date: date) -> DataFrame:
    owners = get_owner_links(book, active_only=True)
    nbv_per_owner = (
        compute_policy_nbv(book.policies.filter(is_valid_sale()), book, REPORT_UPSELL)
        .join(
            owners.groupBy("pol_num").agg(expr("count(DISTINCT cli_num) owners")),
            "pol_num",
        )
        .selectExpr("pol_num", "nvl(nbv, 0) / owners AS nbv")
    )
    purchases = build_purchases(book, up_to=run_date).drop("premium")
    return materialize(
        lookup_join(
            purchases, nbv_per_owner, ["pol_num"], "inner", like=book.policy_clients
        )
    )


def _get_buyers(book: Book, sales: DataFrame, run_date: date) -> DataFrame:
    first_digital_sales = (
        sales.filter("is_digital")
        .groupBy("cli_num")
        .agg(expr("min(struct(issue_date AS start_date, pol_num, plan_code)) AS start"))
        .select("cli_num", "start.*")
        .join(book.customers, "cli_num", "left")
        .join(
            get_first_purchases(book).withColumnRenamed("po_num", "cli_num"),
            "cli_num",
            "left",
        )
    )
    return materialize(
        lookup_join(
            first_digital_sales, get_first_imports(book), ["pol_num"], like=sales
        )
        .withColumns(
            {"new_ind": new_customer_flag("start_date"), "age_band": age_band()}
        )
        .selectExpr(
            "cli_num",
            "source",
            "plan_code",
            "new_ind",
            "age_band",
            "start_date",
            f"datediff(DATE '{run_date}', start_date) AS observed",
        )
    )


def _estimate_phase_rates(
    buyers: DataFrame, phase_nbv: DataFrame, assumptions: Assumptions
) -> DataFrame:
    """Estimate each segment's ``rates``, a map from phase to NBV per buyer-day.

    Credibility weighting shrinks each rate towards the overall mean for its phase.
    """
    exposure_structs = ", ".join(
        f"struct({start} AS phase, greatest(least(observed, {end}) - {start}, 0) AS days)"
        for start, end in PHASES
    )
    exposure = (
        buyers.selectExpr(*SEGMENT, f"inline(array({exposure_structs}))")
        .groupBy(*SEGMENT, "phase")
        .agg(expr("sum(days) AS days"), expr("count_if(days > 0) AS exposed"))
    )
    segment_nbv = phase_nbv.groupBy(*SEGMENT, "phase").agg(
        expr("double(sum(nbv)) AS nbv")
    )
    phase_window = "OVER (PARTITION BY phase)"
    return (
        exposure.join(segment_nbv, [*SEGMENT, "phase"], "left")
        .selectExpr(
            "*",
            "nvl(try_divide(nbv, days), 0) AS own",
            f"nvl(try_divide(sum(nbv) {phase_window}, sum(days) {phase_window}), 0) AS overall",
            f"nvl(try_divide(exposed, exposed + {assumptions.credibility_buyers}), 0) AS trust",
        )
        .withColumn("rate", expr("trust * own + (1 - trust) * overall"))
        .groupBy(*SEGMENT)
        .agg(expr("map_from_entries(collect_list(struct(phase, rate))) AS rates"))
    )


def _projection_sql(assumptions: Assumptions) -> str:
    """Build SQL for projected NBV: the sum of each phase's rate times its discounted days left."""
    decay = assumptions.daily_decay

    def discounted_days_sql(end_day: int) -> str:
        remaining_days = (
            f"greatest(least({end_day} - observed, {assumptions.horizon_days}), 0)"
        )
        return (
            f"-expm1(-{decay}D * {remaining_days}) / {decay}D"
            if decay
            else remaining_days
        )

    return " + ".join(
        f"rates[{start}] * (({discounted_days_sql(end)}) - ({discounted_days_sql(start)}))"
        for start, end in PHASES
    )
