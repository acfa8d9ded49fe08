"""Business rules: code lists, thresholds and valuation settings."""

from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal

# End of the last closed period, and the default run date for built-in queries.
CLOSING_DATE = date(2023, 12, 31)

# A non-digital purchase is an upsell if it follows a digital one by 1 to this many days.
UPSELL_DAYS = 180

# Plans sold online, and the code prefixes of their plan families.
DIGITAL_PLANS = ("FDB01", "BIC01", "BIC02", "BIC03", "BIC04", "PN001")
DIGITAL_FAMILIES = ("FDB", "BIC", "PN0")

# Statuses of policies that never became a sale, and of policies that are still held.
VOID_STATUSES = ("8", "A", "N", "R", "X")
HELD_STATUSES = ("1", "2", "3", "5")

# Instalments per year for each standard payment mode; upsell premiums treat all others as monthly.
INSTALMENTS_BY_MODE = {"12": 1, "06": 2, "03": 4}

# Sales channel codes. "*" is a literal code, not a wildcard.
CORE_BANK_CHANNELS = (
    "03",
    "10",
    "14",
    "16",
    "17",
    "18",
    "19",
    "22",
    "23",
    "24",
    "25",
    "29",
    "30",
    "31",
    "32",
    "33",
    "39",
    "41",
    "44",
    "47",
    "49",
)
BANK_CHANNELS = (*CORE_BANK_CHANNELS, "51", "52", "53")
AFFINITY_CHANNELS = ("48",)
AGENCY_CHANNELS = ("01", "02", "08", "50", "*")
DMTM_CHANNELS = ("05", "06", "07", "34", "36")
MI_CHANNELS = ("09",)

# Location prefixes of the two partner banks with dedicated margins.
PARTNER_BANK_ROUTES = {"TCB": "banca_tcb", "SAG": "banca_scb"}

# Routes that have a margin column, nbv_margin_<route>, in the rate tables.
MARGIN_ROUTES = (
    "agency",
    "banca_other_banks",
    "banca_tcb",
    "banca_scb",
    "dmtm",
    "other_channel_affinity",
    "other_channel",
)
MARGIN_COLUMNS = tuple(f"nbv_margin_{route}" for route in MARGIN_ROUTES)

# Sentinel value for an unknown identity number.
PLACEHOLDER_ID = "ZZ000000000000"


@dataclass(frozen=True)
class Valuation:
    """Settings for computing a sale's new business value (NBV) as an amount times a margin.

    Attributes:
        amount: Column that the margin is applied to.
        lagged_quarters: Use the rates labelled this many quarters before issue. If None, use
            the rates in effect at issue and fall back to the plan's default margins.
        location: Location column. When it is not null, routing is by location instead of channel.
        bank_location: Column checked for a partner bank prefix.
        bank_channels: Channels routed as other banks when there is no location.
        overriding_channels: Channels that use the agency margin even when a location is present.
        mi_margin: Fixed margin for the MI channel, which has no column in the rate tables.
    """

    amount: str = "annual_premium"
    lagged_quarters: int | None = None
    location: str = "loc_code"
    bank_location: str = "loc_code"
    bank_channels: tuple[str, ...] = BANK_CHANNELS
    overriding_channels: tuple[str, ...] = AGENCY_CHANNELS
    mi_margin: Decimal = Decimal("-1.34")


REPORT_UPSELL = Valuation()
REPORT_ANCHOR = Valuation(location="feed_location", bank_location="feed_location")
_MART = Valuation(lagged_quarters=2, overriding_channels=("*",))
MART_ANCHOR = replace(_MART, amount="feed_amt", bank_location="feed_location")
MART_UPSELL = replace(
    _MART, bank_channels=CORE_BANK_CHANNELS, mi_margin=Decimal("-1.34041044648343")
)

# Validity period of an effective-dated rate, in whole months.
RATE_MONTHS = 3

# Lookback window for digital sales, in calendar years before the run year.
MART_YEARS_BACK = 1
REPORT_YEARS_BACK = 2


@dataclass(frozen=True)
class VipTier:
    """A customer tier with a minimum held annual premium and optional minimum tenure in years."""

    label: str
    min_ape: int
    min_tenure: int | None = None


# Ordered from highest to lowest; customers are assigned the first tier they qualify for.
VIP_TIERS = (
    VipTier("1.Platinum Elite", 300_000),
    VipTier("2.Platinum", 150_000),
    VipTier("3.Gold", 65_000),
    VipTier("4.Silver", 20_000, min_tenure=10),
)
NOT_VIP = "5.Not VIP"
