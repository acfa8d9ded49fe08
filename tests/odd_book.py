"""A small synthetic book of business with frequent nulls, duplicates and malformed codes."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from covermart.rules import DIGITAL_PLANS, MARGIN_COLUMNS

PLANS = [
    *DIGITAL_PLANS,
    *["UL001", "EN001", "TM001"] * 2,
    "FDB02",
    "fdb01",
    "BIC01 ",
    "",
    None,
]
STATUSES = [*"111111235", *"4B8ANRX", "1 ", "x", None]
MODES = [
    "12",
    "12",
    "06",
    "03",
    "01",
    "6",
    " 12",
    "\t7\n",
    "-3",
    "+4",
    "00",
    "XX",
    "1.0",
    "",
    None,
]
CHANNELS = [
    "01",
    "02",
    "*",
    "03",
    "49",
    "51",
    "53",
    "48",
    "05",
    "09",
    "9",
    "99",
    "",
    None,
]
LOCATIONS = ["TCB01", "SAG02", "NOR03", "tcb04", " TCB05", "", None, None]
SOURCES = ["shop", "shop", "shop", "Shop", "shop ", "ứng dụng", "", None]
IDENTITIES = [
    *[f"ID{n}" for n in range(12)],
    " id1 ",
    "ıd2",
    "ZZ000000000000",
    "",
    " ",
    None,
]
AGENTS = [f"A{n}" for n in range(9)]
# Skewed key: one client accounts for about a third of all links.
CLIENTS = [f"{n:04}" for n in range(60)] + ["0007"] * 30
# Offsets that put many pairs of sales exactly on the upsell window boundaries.
DAY_OFFSETS = [0, 0, 1, 30, 31, 90, 179, 180, 181, 365]
BASE_DAYS = [
    "2020-12-31",
    "2021-11-30",
    "2022-01-01",
    "2022-09-01",
    "2023-02-28",
    "2023-07-04",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all source tables. Only policies, customers and agents have unique keys."""
    rng = random.Random(seed)
    pick = rng.choice
    policy_numbers = [f"{n:05}" for n in range(420)]

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_date() -> date:
        return date.fromisoformat(pick(BASE_DAYS)) + timedelta(days=pick(DAY_OFFSETS))

    def random_timestamp() -> datetime:
        # The test time zone has a one-hour DST gap on the morning of 12 March 2023.
        midnight = datetime.combine(
            pick([random_date(), random_date(), date(2023, 3, 12)]), datetime.min.time()
        )
        minutes = pick([0, 30, 60, 105, 135, 165, 195, 1439])
        return midnight + timedelta(minutes=minutes, microseconds=pick([0, 0, 1]))

    def random_amount() -> Decimal:
        cents = pick(
            [0, -5000, 10010, 2_000_000, 6_500_000, *[rng.randrange(10**5)] * 9]
        )
        return Decimal(cents).scaleb(-2)

    def random_margins() -> dict:
        return {m: maybe_null(f"{rng.uniform(-0.2, 0.9):.14f}") for m in MARGIN_COLUMNS}

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    month_ends = [
        date(y, m, 1) - timedelta(1) for y in (2021, 2022, 2023) for m in range(1, 13)
    ]
    quarters = [f"{year} Q{n}" for year in (2021, 2022, 2023) for n in (1, 2, 3, 4)] + [
        "2022Q3"
    ]
    non_unique_tables = {
        "policy_clients": [
            {
                "pol_num": pick(policy_numbers),
                "cli_num": pick(CLIENTS),
                "link_typ": pick([*"OOOOOOIBo", None]),
                "rec_status": pick([*"AAAAAAAD", None]),
            }
            for _ in range(650)
        ],
        "submissions": [
            {
                "pol_num": maybe_null(pick(policy_numbers)),
                "source": pick(SOURCES),
                "api_import_time": maybe_null(random_timestamp()),
                "batch_trxn_dt": maybe_null(random_date()),
                "batch_trxn_amt": maybe_null(random_amount()),
                "marketplace_order_id": maybe_null(f"M{rng.randrange(50)}"),
                "case_status": pick(
                    ["Issued", "Pending", 'said "no",\nthen left', None]
                ),
                "case_count": pick([1, 2, 0, None]),
                "agent_location_code": pick(LOCATIONS),
                "agent_code_level_6": maybe_null("R1"),
                "reporting_date": maybe_null(pick(month_ends)),
            }
            for _ in range(450)
        ],
        "policy_snapshot": [
            {
                "po_num": maybe_null(pick(CLIENTS)),
                "pol_num": pick(policy_numbers),
                "frst_iss_dt": maybe_null(random_date()),
                "pol_stat_cd": pick(STATUSES),
                "tot_ape": maybe_null(random_amount()),
            }
            for _ in range(350)
        ],
        "agent_identities": [
            {"id_num": pick(IDENTITIES), "agt_code": code} for code in AGENTS * 2
        ],
        "agent_scorecard": [
            {
                "agt_code": pick(AGENTS),
                "monthend_dt": pick(month_ends) - timedelta(pick([0, 0, 0, 0, 1])),
                "agent_tier": maybe_null(pick(["T1", "T2"])),
            }
            for _ in range(300)
        ],
        "margin_history": [
            {
                "plan_code": pick(PLANS),
                "effective_qtr": maybe_null(pick(quarters)),
                "effective_date": maybe_null(
                    pick(month_ends) + timedelta(pick([-1, 0, 1, 15]))
                ),
                **random_margins(),
            }
            for _ in range(200)
        ],
        "plan_map": [
            {
                "plan_code": pick(PLANS),
                "nbv_factor_group": pick(["G1", "G2", None]),
                **random_margins(),
            }
            for _ in range(14)
        ],
        "locations": [
            {
                "loc_cd": pick(LOCATIONS),
                "rh_code": pick(["R1", "R2", None]),
                "rh_name": maybe_null("N"),
            }
            for _ in range(9)
        ],
    }
    return {name: with_duplicates(rows) for name, rows in non_unique_tables.items()} | {
        "policies": [
            {
                "pol_num": policy_number,
                "plan_code_base": pick(PLANS),
                "vers_num_base": maybe_null("01"),
                "agt_code": maybe_null(pick([*AGENTS, "", " A1", 'A"2,'])),
                "wa_cd_1": maybe_null(pick([*AGENTS, "A99"])),
                "dist_chnl_cd": pick(CHANNELS),
                "pol_iss_dt": maybe_null(random_timestamp()),
                "pol_eff_dt": maybe_null(random_date()),
                "pol_stat_cd": pick(STATUSES),
                "pmt_mode": pick(MODES),
                "mode_prem": maybe_null(random_amount()),
            }
            for policy_number in policy_numbers[:400]
        ],
        "customers": [
            {
                "cli_num": client,
                "id_num": pick(IDENTITIES),
                "sex_code": pick(["F", "M", None]),
                "cur_age": pick([-3, 0, 29, 30, 45, 200, None]),
                "frst_iss_age": pick([19, 20, 35, None]),
                "city": pick(["Northtown", "northtown ", "Cảng", "", None]),
            }
            for client in CLIENTS[:55]
        ],
        "agents": [
            {"agt_code": code, "loc_code": LOCATIONS[index % len(LOCATIONS)]}
            for index, code in enumerate(AGENTS)
        ],
        "policy_status_history": with_duplicates(
            [
                {
                    "pol_num": pick(policy_numbers),
                    "pol_stat_cd": pick(STATUSES),
                    "change_dt": maybe_null(
                        pick([random_date(), random_date(), date(2022, 9, 30)])
                    ),
                    "recorded_at": maybe_null(
                        pick([random_timestamp(), datetime(2023, 1, 1)])
                    ),
                }
                for _ in range(1500)
            ]
        ),
        "owner_link_changes": with_duplicates(
            [
                {
                    "change_id": rng.randrange(4),
                    "pol_num": maybe_null(policy_number),
                    "cli_num": maybe_null(client),
                    "rec_status": pick([*"AAAADa", None]),
                    "recorded_at": maybe_null(random_timestamp()),
                }
                for policy_number in rng.choices(policy_numbers, k=600)
                for client in [pick(CLIENTS)] * pick([1, 2, 3])
            ]
        ),
        "partner_costs": with_duplicates(
            [
                {
                    "entry_id": entry // 2,
                    "source": pick([*SOURCES, " ỨNG DỤNG", "absent"]),
                    "cost_dt": maybe_null(random_date()),
                    "cost_type": pick(
                        ["commission", "commission", "Commission", "fee", None]
                    ),
                    "amount": maybe_null(random_amount()),
                }
                for entry in range(120)
            ]
        ),
        "margin_revisions": [
            {
                "revision_id": revision,
                "published_dt": pick(["2023-10-15", "2023-12-01"]),
                "plan_code": pick(PLANS),
                "effective_qtr": maybe_null(pick(quarters[3:])),
                **random_margins(),
            }
            for revision in range(70)
        ],
    }
