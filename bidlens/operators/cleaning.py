"""Cleaning of the bid table and of the service lines.

Both cleanings are idempotent: an input that already carries the cleaned
columns is returned unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions import parse_decimal_text, parse_timestamp_text, strip_outer_whitespace, whole_days
from bidlens.settings import (
    BY_BID,
    DEFAULT_THRESHOLDS,
    REQUEST_REASONS,
    UNRELIABLE_PRODUCTS,
    WHOLE,
    WIN_FLAGS,
    Thresholds,
    checked_scope,
)
from bidlens.sources.schemas import PRODUCT_KEY

DATE_COLUMNS = ("StatusDate", "ProposedDate", "InitiationDate")

CLEAN_BID_COLUMNS = (
    "BidNumber",
    "Status",
    "StatusDate",
    "ProposedDate",
    "InitiationDate",
    "Category",
    "Region",
    "District",
    "RequestReason",
    "LeadAccount",
)


def win_flag(status: str | Column) -> Column:
    """'1' for won codes, '0' for rejected, 'Unclassified' for anything else."""
    s = F.col(status) if isinstance(status, str) else status
    expr = F.lit("Unclassified")
    for code, value in WIN_FLAGS.items():
        expr = F.when(s == F.lit(code), F.lit(value)).otherwise(expr)
    return expr


def request_reason(reason: str | Column = "RequestReason") -> Column:
    """Reason code read as a number: 1 retention, 2 penetration, 3 conversion, else 'Other'."""
    r = F.col(reason) if isinstance(reason, str) else reason
    number = parse_decimal_text(r)
    expr = F.lit("Other")
    for code, name in REQUEST_REASONS.items():
        expr = F.when(number == F.lit(float(code)), F.lit(name)).otherwise(expr)
    return expr


def coerce_bid_dates(bids: DataFrame) -> DataFrame:
    """Parses the three bid dates; unparseable or out-of-range text gives NULL."""
    return bids.withColumns({c: parse_timestamp_text(c) for c in DATE_COLUMNS})


def latest_status_dates(bid: DataFrame) -> DataFrame:
    """Latest parsed status date per bid of the raw bid view, a per-bid
    aggregate combined map-side. The header table holds every raw row of
    each bid it keeps, so this equals the maximum over the header rows."""
    return bid.groupBy(F.col("NVP_BID_NR").alias("BidNumber")).agg(
        F.max(parse_timestamp_text("BID_STS_EFF_DT")).alias("_latest_status")
    )


def clean_bids(
    bid_table: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    latest_status: DataFrame | None = None,
    scope: str = BY_BID,
) -> DataFrame:
    """Cleans the bid table: dates, stale-proposal ageing, win flags, request
    reason, weeks since initiation and month of the bid.

    ``Proposed_Lag`` counts whole days from the proposal to the latest status
    date of the bid's rows. That maximum is a per-bid aggregate (combined
    map-side) joined back on the bid, so a bid with very many header rows is
    never gathered into one task; adaptive execution splits such a bid's
    side of the join. ``latest_status`` (BidNumber, _latest_status), e.g.
    from ``latest_status_dates`` of the raw bid view, saves recomputing the
    header table for that aggregate. With ``scope="all"`` the lag runs to the
    latest status date of all bids together.
    """
    if "Proposed_Lag" in bid_table.columns:
        return bid_table
    bids = bid_table
    if "RequestReason" not in bids.columns:
        bids = bids.withColumn("RequestReason", F.lit("1"))
    bids = coerce_bid_dates(bids.select(*CLEAN_BID_COLUMNS))
    if latest_status is None:
        latest_status = bids.groupBy("BidNumber").agg(F.max("StatusDate").alias("_latest_status"))
    if checked_scope(scope) == WHOLE:
        bids = bids.crossJoin(F.broadcast(latest_status.agg(F.max("_latest_status").alias("_latest_status"))))
    else:
        bids = bids.join(latest_status.select("BidNumber", "_latest_status"), on="BidNumber", how="left")
    lag = whole_days("ProposedDate", "_latest_status")
    status = F.col("Status")
    cleaned = bids.withColumn("Proposed_Lag", lag).withColumn(
        "Status_Updated",
        F.when((status == "P") & (F.col("Proposed_Lag") > thresholds.stale_proposal_days), F.lit("R")).otherwise(
            status
        ),
    )
    return cleaned.select(
        "BidNumber",
        *[F.col(c).cast("timestamp").alias(c) if c in DATE_COLUMNS else F.col(c) for c in CLEAN_BID_COLUMNS[1:]],
        "Proposed_Lag",
        "Status_Updated",
        F.when(status == "P", F.lit(1)).otherwise(F.lit(0)).alias("ProposalBid_Flag"),
        win_flag(status).alias("Win_Flag"),
        win_flag("Status_Updated").alias("Win_Flag_Updated"),
        request_reason().alias("Request_Reason_Descr"),
        (whole_days("InitiationDate", "StatusDate") / F.lit(7.0)).alias("Wks_since_Init"),
        F.month("InitiationDate").alias("Month_of_Bid"),
    )


def product_lookup(service_product: DataFrame) -> DataFrame:
    """The (service, direction, feature) → product lookup, one row per key
    and product. Prepare it once and pass it to every join that needs it."""
    return service_product.select(*PRODUCT_KEY, "Product").distinct()


def attach_product(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of lines with a prepared product lookup; unmatched lines get
    a NULL product."""
    return lines.join(lookup, on=list(PRODUCT_KEY), how="left")


def lookup_product(lines: DataFrame, service_product: DataFrame) -> DataFrame:
    """Attaches the product of each line from the (service, direction,
    feature) lookup; unmatched lines get a NULL product."""
    return attach_product(lines, product_lookup(service_product))


def drop_unreliable_products(lines: DataFrame) -> DataFrame:
    """Removes lines of unreliable products; lines without a product stay."""
    p = F.col("Product")
    return lines.filter(p.isNull() | ~p.isin(*UNRELIABLE_PRODUCTS))


def drop_unmapped_products(lines: DataFrame) -> DataFrame:
    """Removes lines without a product."""
    return lines.filter(F.col("Product").isNotNull())


def clean_services(
    service_table: DataFrame, service_product: DataFrame, lookup: DataFrame | None = None
) -> DataFrame:
    """Attaches each line's product, trims the competitor name and drops
    lines of unreliable products. Unmapped lines are kept for review.
    ``lookup`` is a lookup already made by ``product_lookup``."""
    if "Product" in service_table.columns:
        return service_table
    columns = service_table.columns
    trimmed = service_table.withColumn("Competitor", strip_outer_whitespace("Competitor"))
    with_product = attach_product(trimmed, lookup if lookup is not None else product_lookup(service_product))
    return drop_unreliable_products(with_product).select(*columns, "Product")
