"""Declared schemas of the source tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from covermart.rules import MARGIN_COLUMNS

_TEXT = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_INT = IntegerType()
_ID = LongType()
_MONEY = DecimalType(18, 2)
_MARGINS = dict.fromkeys(MARGIN_COLUMNS, DecimalType(16, 14))


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "policies": _schema(
        pol_num=_TEXT,
        plan_code_base=_TEXT,
        vers_num_base=_TEXT,
        agt_code=_TEXT,
        wa_cd_1=_TEXT,
        dist_chnl_cd=_TEXT,
        pol_iss_dt=_TIMESTAMP,
        pol_eff_dt=_DATE,
        pol_stat_cd=_TEXT,
        pmt_mode=_TEXT,
        mode_prem=_MONEY,
    ),
    "policy_clients": _schema(
        pol_num=_TEXT, cli_num=_TEXT, link_typ=_TEXT, rec_status=_TEXT
    ),
    "submissions": _schema(
        pol_num=_TEXT,
        source=_TEXT,
        api_import_time=_TIMESTAMP,
        batch_trxn_dt=_DATE,
        batch_trxn_amt=_MONEY,
        marketplace_order_id=_TEXT,
        case_status=_TEXT,
        case_count=_INT,
        agent_location_code=_TEXT,
        agent_code_level_6=_TEXT,
        reporting_date=_DATE,
    ),
    "policy_snapshot": _schema(
        po_num=_TEXT,
        pol_num=_TEXT,
        frst_iss_dt=_DATE,
        pol_stat_cd=_TEXT,
        tot_ape=_MONEY,
    ),
    "customers": _schema(
        cli_num=_TEXT,
        id_num=_TEXT,
        sex_code=_TEXT,
        cur_age=_INT,
        frst_iss_age=_INT,
        city=_TEXT,
    ),
    "agents": _schema(agt_code=_TEXT, loc_code=_TEXT),
    "agent_identities": _schema(id_num=_TEXT, agt_code=_TEXT),
    "agent_scorecard": _schema(agt_code=_TEXT, monthend_dt=_DATE, agent_tier=_TEXT),
    "margin_history": _schema(
        plan_code=_TEXT, effective_qtr=_TEXT, effective_date=_DATE, **_MARGINS
    ),
    "plan_map": _schema(plan_code=_TEXT, nbv_factor_group=_TEXT, **_MARGINS),
    "locations": _schema(loc_cd=_TEXT, rh_code=_TEXT, rh_name=_TEXT),
}

# Optional sources used by some analyses. The mart and the report do not require them.
ADDITIONAL_SCHEMAS = {
    "policy_status_history": _schema(
        pol_num=_TEXT, pol_stat_cd=_TEXT, change_dt=_DATE, recorded_at=_TIMESTAMP
    ),
    "owner_link_changes": _schema(
        change_id=_ID,
        pol_num=_TEXT,
        cli_num=_TEXT,
        rec_status=_TEXT,
        recorded_at=_TIMESTAMP,
    ),
    "partner_costs": _schema(
        entry_id=_ID, source=_TEXT, cost_dt=_DATE, cost_type=_TEXT, amount=_MONEY
    ),
    "margin_revisions": _schema(
        revision_id=_ID,
        published_dt=_DATE,
        plan_code=_TEXT,
        effective_qtr=_TEXT,
        **_MARGINS,
    ),
}
ALL_SCHEMAS = SCHEMAS | ADDITIONAL_SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def find_schema_mismatches(table: str, stored_schema: StructType) -> list[str]:
    """Describe each missing or mistyped column of ``table``. Extra columns are ignored."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored_schema
    }
    expected_types = {
        field.name: field.dataType.simpleString() for field in ALL_SCHEMAS[table]
    }
    return [
        f"{table}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
