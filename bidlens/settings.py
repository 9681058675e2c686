"""Business constants of the bid-pricing features, in one place.

These values define the features, so they must stay as stated: product
classes, competitor carrier codes, status and reason codes, thresholds of
the flags, the rollout switch and the zone/weight bands.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Product classes: products whose revenue is pooled per class.
GROUND_PRODUCTS = ("GND_Com", "GND_Resi", "GND_USPS")
AIR_PRODUCTS = ("1DA", "2DA", "3DA")
INTL_PRODUCTS = ("Import", "Export")
RESI_USPS_PRODUCTS = ("GND_Resi", "GND_USPS")

# Product -> Product_Mode label; any other product is 'Unknown'.
PRODUCT_MODE = {
    "GND_Com": "GND",
    "GND_Resi": "GND",
    "GND_USPS": "GND",
    "GND_CWT": "GND_CWT",
    "1DA": "AIR",
    "2DA": "AIR",
    "3DA": "AIR",
    "Air_CWT": "AIR_CWT",
    "Import": "IE",
    "Export": "IE",
}

# Products whose lines are dropped as unreliable during cleaning.
UNRELIABLE_PRODUCTS = ("GND_Unclassified", "Unknown")

# Incumbent carrier codes that stand for FedEx; all others are 'Other'.
FEDEX_CARRIERS = (15, 16, 60, 83)

# The competitor names a line can carry: the FedEx name and the name of
# every other carrier.
FEDEX_NAME = "FedEx"
OTHER_NAME = "Other"
COMPETITOR_NAMES = (FEDEX_NAME, OTHER_NAME)

# Bid category codes.
CATEGORY_NAMES = {1: "National", 2: "Major", 3: "Key", 4: "Small"}

# Request reason codes.
REQUEST_REASONS = {1: "RETENTION", 2: "PENETRATION", 3: "CONVERSION"}

# Status codes that count as won ('1') or lost ('0').
WIN_FLAGS = {"A": "1", "C": "1", "O": "1", "R": "0"}

# Weekly values from quarterly prior revenue.
WEEKS_PER_QUARTER = 13

# Accessorial line marker in the pricing response.
ACCESSORIAL_MODE = "ACY"

# Incentive cell type that receives recommended prices.
PRICED_CELL_TYPE = "P"

# Weight bands in pounds: (column prefix, upper end, inclusive). The last
# band is open-ended.
WEIGHT_BANDS = (
    ("0_0_5", 0.5),
    ("0_5625_1", 1.0),
    ("2_2", 2.0),
    ("3_3", 3.0),
    ("4_4", 4.0),
    ("5_5", 5.0),
    ("6_10", 10.0),
    ("11_15", 15.0),
    ("16_20", 20.0),
    ("21_25", 25.0),
    ("26_30", 30.0),
    ("31_40", 40.0),
    ("41_50", 50.0),
    ("51_75", 75.0),
    ("76_100", 100.0),
    ("101_535068", None),
)

# Delivery zones with their own share column.
ZONES = ("2", "3", "4", "5", "6", "7", "8", "44", "45", "46")

# Accessorial incentive breaks: (type, threshold, incentive). RES thresholds
# are shares, GDL thresholds weekly amounts.
ACCESSORIAL_BREAKS = (
    ("RES", 0.1, 0.0),
    ("RES", 0.15, 0.0),
    ("RES", 0.2, 0.0),
    ("RES", 0.27, 0.25),
    ("RES", 0.35, 0.25),
    ("GDL", 2000.0, 0.0),
    ("GDL", 5000.0, 0.0),
    ("GDL", 7000.0, 0.25),
    ("GDL", 10000.0, 0.25),
)

# Accessorial code that each break type covers.
ACCESSORIAL_BREAK_CODES = {"RES": "RSD", "GDL": "DLA"}


@dataclass(frozen=True)
class Thresholds:
    """Cut-offs of the derived flags and labels."""

    stale_proposal_days: int = 90
    fedex_dominant: float = 0.95
    third_party_dominant: float = 0.2
    conversion_new_volume: float = 0.6
    retention_new_volume: float = 0.2
    ground_centric: float = 0.8
    air_centric: float = 0.6
    resi_usps_centric: float = 0.6
    intl_centric: float = 0.4
    keyed_higher: float = 1.2
    keyed_lower: float = 0.8
    keyed_estimate_floor: float = 1.0
    small_bid_revenue: float = 200.0


@dataclass(frozen=True)
class Rollout:
    """Bids take part in the write-back when the last digit of their number
    is switched on. Only digit 1 is on by default."""

    digits_on: tuple[int, ...] = field(default=(1,))


# What a maximum or mean over "the rows" covers: each bid by itself, or all bids of the
# input together, as when the input is the frame of one pricing run.
BY_BID, WHOLE = "bid", "all"


def checked_scope(scope: str) -> str:
    if scope not in (BY_BID, WHOLE):
        raise ValueError(f"The scope is {BY_BID!r} or {WHOLE!r}, not {scope!r}")
    return scope


DEFAULT_THRESHOLDS = Thresholds()
DEFAULT_ROLLOUT = Rollout()
