"""Reading bid tables and lookups.

Tables are read lazily with declared schemas, so filters on the bid number
and column selections reach the Parquet scan. A folder holds one
``<name>.parquet`` per table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions import parse_decimal_text
from bidlens.sources.schemas import BID, SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def bid_filter(bids: Iterable[str] | DataFrame | None) -> Column | None:
    """Filter expression for a literal bid list (pushed to the scan)."""
    if bids is None or isinstance(bids, DataFrame):
        return None
    return F.col(BID).isin(list(bids))


def restrict_to_bids(df: DataFrame, bids: Iterable[str] | DataFrame | None) -> DataFrame:
    """Keeps the rows of the given bids. A literal list becomes an ``IN``
    filter that Parquet pushes down; a DataFrame of bids becomes a left semi
    join, which never multiplies rows."""
    if bids is None:
        return df
    if isinstance(bids, DataFrame):
        return df.join(bids.select(BID).distinct(), on=BID, how="left_semi")
    return df.filter(bid_filter(bids))


def scan_by_bid(df: DataFrame, bids: Iterable[str] | DataFrame | None) -> DataFrame:
    """All columns of a bid view for the given bids, repeated rows kept."""
    return restrict_to_bids(df, bids)


TARGET_PRICE_COLUMNS = (
    "NVP_BID_NR",
    "SVC_GRP_NR",
    "PND_STS_CD",
    "CPE_ETM_RPP_A",
    "SVC_GRP_TRG_PSE_A",
    "SVC_TRG_LOW_RNG_A",
    "SVC_TRG_HI_RNG_A",
    "TRG_PSE_FCR_NR",
)


def scan_target_prices(target_price: DataFrame, bids=None) -> DataFrame:
    """The eight target-price columns the pricing stages use."""
    return restrict_to_bids(target_price, bids).select(*TARGET_PRICE_COLUMNS)


ZONE_WEIGHT_COLUMNS = (
    "NVP_BID_NR",
    "SVC_GRP_NR",
    "SVC_GRP_SUF_NR",
    "DEL_ZN_NR",
    "WGT_MS_UNT_TYP_CD",
    "WGT_CGY_WGY_QY",
    "PKGBOL",
)


def weight_in_pounds(weight_text: str | Column = "WGT_CGY_WGY_QY", unit: str | Column = "WGT_MS_UNT_TYP_CD") -> Column:
    """Package weight in pounds: the text read as a decimal number rounded to
    2 places, divided by 16 when the unit is exactly 'OZ'. Any other unit is
    taken as pounds; text that is not a plain number gives NULL."""
    w = F.col(weight_text) if isinstance(weight_text, str) else weight_text
    u = F.col(unit) if isinstance(unit, str) else unit
    number = parse_decimal_text(w)
    text = F.trim(w.cast("string"))
    rounded = F.when(number.isNotNull(), text.try_cast("decimal(38,2)")).cast("double")
    return F.when(u == "OZ", rounded / F.lit(16.0)).otherwise(rounded)


def scan_zone_weight(zone_weight: DataFrame, bids=None) -> DataFrame:
    """Zone/weight package distribution without the all-zones rows, with the
    package weight in pounds. Unknown zones other than 'ALL' stay."""
    zw = restrict_to_bids(zone_weight, bids)
    return (
        zw.filter(F.col("DEL_ZN_NR").isNotNull() & (F.col("DEL_ZN_NR") != "ALL"))
        .select(*ZONE_WEIGHT_COLUMNS)
        .withColumn("WEIGHT", weight_in_pounds())
    )


# Marker of a missing CSV value that no text uses. With it, an unquoted empty
# field reads as NULL while a quoted empty field ("") stays an empty text.
CSV_NULL_MARKER = "\u0001"


def has_open_quotes(spark: SparkSession, path: str) -> bool:
    """Whether a line of the file leaves a quoted field open, so that a record may go on
    in the next line. Quotes inside a field are doubled, so a line that closes all its
    fields has an even number of them."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def csv_reader(spark: SparkSession, path: str | None = None):
    """Reader of headed CSV that keeps text byte for byte: no trimming, and
    empty text apart from a missing value.

    Records that span lines can only be found by reading a file from its start in one
    task. With a ``path``, that is done only if a first pass finds such records there;
    other files, however large, are split among many tasks."""
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL_MARKER)
        .option("escape", '"')
        .option("multiLine", path is None or has_open_quotes(spark, path))
    )


def scan_csv_lookup(spark: SparkSession, path: str, name: str = "service_product") -> DataFrame:
    """A headed, comma-separated lookup file read with the declared schema.

    Columns are matched by header name, so their order in the file does not
    matter. Text is kept byte for byte (no trimming). A missing file raises.
    """
    schema = SCHEMAS[name]
    raw = csv_reader(spark, path).option("inferSchema", False).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"lookup {path} lacks columns {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
