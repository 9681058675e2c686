"""Feature tables that are kept up to date from one extract to the next.

``store_features`` computes the product and bid features of an extract once and writes
them to a folder. ``refresh_features`` brings them up to date with a later extract. It
computes only the bids whose raw rows differ and carries all other rows over, so the work
follows the number of changed bids. Every feature depends on its own bid and the product
lookup alone, which is why the result equals that of computing everything anew. After a
change of the lookup or of the thresholds, store all features again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.operators import bids as bid_ops
from bidlens.operators import changes
from bidlens.plans.build import BidData
from bidlens.sources.schemas import BID
from bidlens.sources.storage import stored

#: The raw tables that the features are computed from.
FEATURE_SOURCES = ("service_group", "shipper_service", "target_price")

PRODUCT_FEATURES, BID_FEATURES = "product_features", "bid_features"


def changed_bids(current: BidData, previous: BidData) -> DataFrame:
    """The bids with different raw rows in the two extracts, those that are new or
    gone included."""
    now, before = ({name: data.table(name) for name in FEATURE_SOURCES} for data in (current, previous))
    return changes.extract_changes(now, before).select(BID).distinct()


def store_features(data: BidData, folder: str) -> None:
    """Writes the product features and the bid features of ``data`` below ``folder``."""
    everything = data.product_features.withColumn("recomputed", F.lit(True))
    products = stored(everything, f"{folder}/{PRODUCT_FEATURES}")
    summary = bid_ops.bid_summary(products, data.thresholds).withColumn("recomputed", F.lit(True))
    stored(summary, f"{folder}/{BID_FEATURES}")


def refresh_features(current: BidData, changed: DataFrame, old: str, new: str) -> tuple[DataFrame, DataFrame]:
    """(product features, bid features) of ``current``, written below the folder
    ``new``: the rows of ``changed`` bids computed anew, the others from the folder
    ``old``. ``recomputed`` tells which."""
    spark = current.spark
    changed = stored(changed, f"{new}/changed_bids")
    fresh = BidData(spark, current.folder, changed, current.thresholds, current.lookups, current.prefix)
    products = stored(fresh.product_features, f"{new}/changed_products")
    tables = {PRODUCT_FEATURES: products, BID_FEATURES: bid_ops.bid_summary(products, current.thresholds)}
    gone = changed.withColumnRenamed(BID, "BidNumber")
    refreshed = []
    for name, rows in tables.items():
        kept = spark.read.parquet(f"{old}/{name}").join(gone, "BidNumber", "left_anti")
        merged = rows.withColumn("recomputed", F.lit(True)).unionByName(kept.withColumn("recomputed", F.lit(False)))
        refreshed.append(stored(merged, f"{new}/{name}"))
    return tuple(refreshed)
