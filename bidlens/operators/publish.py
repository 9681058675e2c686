"""Write-back of recommended incentives into the incentive table.

The pricing model returns priced lines; the write-back applies them to the
incentive cells of type 'P' as one keyed, set-based update:

1. keep bids in the rollout (last digit of the bid number switched on);
2. split accessorial lines ('ACY') from product lines (a NULL mode counts
   as a product line);
3. match accessorial lines to the bid's accessorial groups on six codes
   (a side output);
4. drop product lines of accessorial groups and lines with a missing price;
5. round each price half-up to 3 decimals and keep, per (bid, group), the
   greatest rounded (incentive, low, high) triple;
6. left-join the winners to the cells and replace the three values of
   matching 'P' cells.

Every step is a filter, a join on (bid, group) or a (bid, group) aggregate,
so each bid is handled in parallel and no row is inserted or deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions import round3
from bidlens.settings import ACCESSORIAL_MODE, DEFAULT_ROLLOUT, PRICED_CELL_TYPE, Rollout
from bidlens.sources.schemas import ACCESSORIAL_CODES, BID, GRP

PRICES = ("Incentive_Freight", "Target_Low", "Target_High")
CELL_VALUES = ("RCM_NCV_QY", "NCV_MIN_QY", "NCV_MAX_QY")


def in_rollout(rollout: Rollout = DEFAULT_ROLLOUT, bid: str = BID) -> Column:
    """True for bids whose number ends in a digit that is switched on."""
    last = F.substring(F.col(bid), -1, 1)
    return last.isin(*[str(d) for d in rollout.digits_on])


def rollout_gate(df: DataFrame, rollout: Rollout | DataFrame | None = DEFAULT_ROLLOUT) -> DataFrame:
    """The rows of bids in the rollout, which may be a table (Digit, On); all
    rows if it is None."""
    if rollout is None:
        return df
    if isinstance(rollout, DataFrame):
        on = rollout.where("On").select(F.col("Digit").cast("string").alias("_digit"))
        return df.join(on, F.substring(BID, -1, 1) == F.col("_digit"), "left_semi")
    return df.filter(in_rollout(rollout))


def rollout_table(spark: SparkSession, rollout: Rollout = DEFAULT_ROLLOUT) -> DataFrame:
    return spark.createDataFrame([(d, d in rollout.digits_on) for d in range(10)], "Digit int, On boolean")


def split_accessorials(response: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accessorial lines, product lines); a NULL mode is a product line."""
    is_acy = F.col("Product_Mode").eqNullSafe(ACCESSORIAL_MODE)
    return response.filter(is_acy), response.filter(~is_acy)


def match_accessorials(acy_lines: DataFrame, accessorial: DataFrame) -> DataFrame:
    """Recovers the service group of each accessorial line from the bid's
    accessorial rows with the same six codes (NULL matches NULL). Each
    matching pair gives a row; the line's own group number is ignored."""
    lines = acy_lines.select(BID, *ACCESSORIAL_CODES, *PRICES).alias("l")
    acc = accessorial.select(BID, GRP, *ACCESSORIAL_CODES).alias("a")
    cond = [F.col(f"l.{BID}") == F.col(f"a.{BID}")] + [
        F.col(f"l.{c}").eqNullSafe(F.col(f"a.{c}")) for c in ACCESSORIAL_CODES
    ]
    return lines.join(acc, on=cond, how="inner").select(
        F.col(f"l.{BID}").alias(BID),
        F.col(f"a.{GRP}").alias(GRP),
        *[F.col(f"l.{c}").alias(c) for c in ACCESSORIAL_CODES],
        *[F.col(f"l.{p}").alias(p) for p in PRICES],
    )


def exclude_accessorial_groups(lines: DataFrame, accessorial: DataFrame) -> DataFrame:
    """Drops lines whose (bid, group) is an accessorial group of the bid."""
    groups = accessorial.select(BID, GRP).distinct()
    return lines.join(groups, on=[BID, GRP], how="left_anti")


def rounded_candidates(product_lines: DataFrame) -> DataFrame:
    """Product lines with all three prices present, rounded to 3 decimals."""
    present = product_lines.filter(
        F.col("Incentive_Freight").isNotNull() & F.col("Target_Low").isNotNull() & F.col("Target_High").isNotNull()
    )
    return present.select(BID, GRP, *[round3(p).alias(p) for p in PRICES])


def winning_triples(candidates: DataFrame, with_count: bool = False) -> DataFrame:
    """Per (bid, group): the greatest rounded (incentive, low, high) triple."""
    triple = F.struct(*[F.col(p) for p in PRICES])
    aggs = [F.max(triple).alias("_best")]
    if with_count:
        aggs.append(F.count_distinct(triple).alias("candidate_count"))
    best = candidates.groupBy(BID, GRP).agg(*aggs)
    cols = [BID, GRP, *[F.col(f"_best.{p}").alias(p) for p in PRICES]]
    if with_count:
        cols.append("candidate_count")
    return best.select(*cols)


def incentive_updates(
    response: DataFrame,
    accessorial: DataFrame,
    rollout: Rollout | DataFrame | None = DEFAULT_ROLLOUT,
    with_count: bool = True,
) -> DataFrame:
    """The winning rounded price triple per (bid, group) that the write-back applies."""
    _, product_lines = split_accessorials(rollout_gate(response, rollout))
    kept = exclude_accessorial_groups(product_lines, accessorial)
    return winning_triples(rounded_candidates(kept), with_count=with_count)


def apply_updates(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Next state of the incentive table: 'P' cells with an update take the
    new values, every other row keeps its own. Row count is unchanged."""
    upd = updates.select(
        BID, GRP, *[F.col(p).alias(f"_new_{v}") for p, v in zip(PRICES, CELL_VALUES)], F.lit(True).alias("_hit")
    )
    joined = cells.join(upd, on=[BID, GRP], how="left")
    take = (F.col("NCV_DTR_DAT_TYP_CD") == PRICED_CELL_TYPE) & F.col("_hit").isNotNull()
    return joined.select(
        *[
            F.when(take, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in CELL_VALUES else F.col(c)
            for c in cells.columns
        ]
    )


def publish_incentives(
    cells: DataFrame,
    response: DataFrame,
    accessorial: DataFrame,
    rollout: Rollout | DataFrame | None = DEFAULT_ROLLOUT,
) -> tuple[DataFrame, DataFrame]:
    """(next incentive table, matched accessorial lines)."""
    gated = rollout_gate(response, rollout)
    acy, _ = split_accessorials(gated)
    matched = match_accessorials(acy, accessorial)
    updates = incentive_updates(response, accessorial, rollout, with_count=False)
    return apply_updates(cells, updates), matched


def write_back_changes(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """The incentive cells that a write-back changes, for review before a
    rollout: each 'P' cell with an update whose values differ from the
    update (NULL-safe), with its current and its new values. Repeated cells
    stay repeated. Updates are one row per (bid, group), so the join never
    multiplies cells."""
    upd = updates.select(BID, GRP, *[F.col(p).alias(f"New_{v}") for p, v in zip(PRICES, CELL_VALUES)])
    priced = cells.filter(F.col("NCV_DTR_DAT_TYP_CD") == PRICED_CELL_TYPE)
    joined = priced.join(upd, on=[BID, GRP], how="inner")
    changed = None
    for v in CELL_VALUES:
        differs = ~F.col(v).eqNullSafe(F.col(f"New_{v}"))
        changed = differs if changed is None else changed | differs
    return joined.filter(changed).select(BID, GRP, *CELL_VALUES, *[f"New_{v}" for v in CELL_VALUES])


def accessorial_match_summary(acy_lines: DataFrame, accessorial: DataFrame) -> DataFrame:
    """Per bid with accessorial lines: how many lines there are and how many
    match the accessorial rows of exactly one service group, of several, or
    of none (six codes equal, NULL equal to NULL).

    Lines and accessorial rows are each reduced to one row per (bid, six
    codes) first, with the line count and the number of distinct groups.
    The join of the two reduced sides then gives every line's match count
    without pairing lines with accessorial rows.
    """
    lines = acy_lines.groupBy(BID, *ACCESSORIAL_CODES).agg(F.count(F.lit(1)).alias("_lines"))
    groups = accessorial.groupBy(BID, *ACCESSORIAL_CODES).agg(F.count_distinct(GRP).alias("_groups"))
    cond = [lines[BID] == groups[BID]] + [lines[c].eqNullSafe(groups[c]) for c in ACCESSORIAL_CODES]
    joined = lines.join(groups, on=cond, how="left").select(
        lines[BID].alias(BID), "_lines", F.coalesce(groups["_groups"], F.lit(0)).alias("_groups")
    )
    g = F.col("_groups")
    return joined.groupBy(BID).agg(
        F.sum("_lines").alias("accessorial_lines"),
        F.coalesce(F.sum(F.when(g == 1, F.col("_lines"))), F.lit(0)).alias("one_group"),
        F.coalesce(F.sum(F.when(g > 1, F.col("_lines"))), F.lit(0)).alias("several_groups"),
        F.coalesce(F.sum(F.when(g == 0, F.col("_lines"))), F.lit(0)).alias("no_group"),
    )
