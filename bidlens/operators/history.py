"""What a shipper account did on earlier bids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.sources.schemas import BID

ACCOUNT = "SHR_AC_NR"


def account_bid_history(bid_shipper: DataFrame, clean_bids: DataFrame) -> DataFrame:
    """Per bid and account: the account's bids proposed earlier, how many of
    them were already won by then, and the latest of them. A bid without a
    proposal date has NULLs and counts for no other bid.

    Bids are counted per account and date first, so the running totals go over
    the dates of an account and not over its bids."""
    dates = clean_bids.groupBy(F.col("BidNumber").alias(BID)).agg(
        F.min("ProposedDate").alias("date"), F.min(F.when(F.col("Win_Flag") == "1", F.col("StatusDate"))).alias("won")
    )
    entries = bid_shipper.select(BID, ACCOUNT).distinct().join(dates, BID, "left")
    dated = entries.where("date is not null")
    proposed = dated.select(ACCOUNT, "date", F.lit(1).alias("bids"), F.lit(0).alias("wins"), BID)
    # A win counts once the bid was both proposed and won.
    won = dated.where("won is not null").select(
        ACCOUNT, F.greatest("date", "won").alias("date"), F.lit(0), F.lit(1), F.lit(None).cast("string")
    )
    by_date = (
        proposed.union(won)
        .groupBy(ACCOUNT, "date")
        .agg(F.sum("bids").alias("bids"), F.sum("wins").alias("wins"), F.max(BID).alias("last"))
    )
    before = Window.partitionBy(ACCOUNT).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    history = by_date.select(
        ACCOUNT,
        "date",
        F.coalesce(F.sum("bids").over(before), F.lit(0)).alias("Hist_Num_Bids"),
        F.coalesce(F.sum("wins").over(before), F.lit(0)).alias("Hist_Num_Won"),
        F.last("last", ignorenulls=True).over(before).alias("Last_BidNumber"),
    )
    return entries.join(history, [ACCOUNT, "date"], "left").select(
        BID, ACCOUNT, "Hist_Num_Bids", "Hist_Num_Won", "Last_BidNumber"
    )
