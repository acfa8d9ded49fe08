"""Predicates on plan, status and identity codes. Comparisons are exact and nulls never match."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr, translate, trim

from covermart import rules


def to_sql_list(codes: Iterable[str]) -> str:
    """Format the codes as a parenthesized list of SQL string literals."""
    return f"({', '.join(map(repr, codes))})"


def is_digital(plan_col: str = "plan_code_base") -> Column:
    """Check whether the plan is sold online."""
    return expr(f"{plan_col} IN {to_sql_list(rules.DIGITAL_PLANS)}")


def in_digital_family(plan_col: str = "plan_code_base") -> Column:
    """Check for a digital plan code prefix. Prefix filters are pushed down to the file scan."""
    return expr(
        " OR ".join(f"{plan_col} LIKE '{family}%'" for family in rules.DIGITAL_FAMILIES)
    )


def is_valid_sale(status_col: str = "pol_stat_cd") -> Column:
    """Check whether the policy counts as a sale, even if it has since terminated."""
    return expr(f"{status_col} NOT IN {to_sql_list(rules.VOID_STATUSES)}")


def is_held(status_col: str = "pol_stat_cd") -> Column:
    """Check whether the policy is still in force."""
    return expr(f"{status_col} IN {to_sql_list(rules.HELD_STATUSES)}")


def is_valid_identity_number(id_col: str = "id_num") -> Column:
    """Check that the identity number is neither empty nor the placeholder."""
    return expr(f"{id_col} NOT IN {to_sql_list(['', rules.PLACEHOLDER_ID])}")


def normalize_partner_name(source_col: str = "source") -> Column:
    """Trim the partner name and lowercase its ASCII letters."""
    return translate(trim(source_col), ascii_uppercase, ascii_lowercase)
