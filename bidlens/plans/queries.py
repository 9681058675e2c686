"""Named jobs over a folder of bid tables.

Each function takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame; nothing runs
until the caller acts on it. They are the entry points a scheduler or a
notebook calls; the logic lives in ``bidlens.operators``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import bids as bid_ops
from bidlens.operators import (
    ceiling,
    cleaning,
    history,
    inferred,
    products,
    publish,
    raw_checks,
    recommend,
    reports,
    review,
    shippers,
    similar,
    targets,
    win_model,
)
from bidlens.plans import build, model_input, refresh
from bidlens.plans.build import BidData, impute_prior_incentive_column
from bidlens.sources import incentive_store, ranges, readers, snapshot, storage, versions
from bidlens.streaming import publish_stream
from bidlens.operators.services import LINE_COPIES
from bidlens.settings import ACCESSORIAL_BREAK_CODES, DEFAULT_ROLLOUT
from bidlens.sources.schemas import BID, GRP, PREVIOUS, PREVIOUS_TABLES

PRODUCT_KEYS = ["BidNumber", "Product"]


def _data(spark: SparkSession, folder: str) -> BidData:
    return BidData(spark, folder)


# ------------------------------------------------------------ shipper stage


def shipper_list_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Projected list revenue of each shipper account on each bid."""
    return shippers.shipper_list_revenue(_data(spark, folder).shipper_service)


def prior_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Prior gross and net revenue of each service group, quarterly and weekly."""
    return shippers.prior_revenue(_data(spark, folder).shipper_service)


def modal_region_district(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent region and district of each bid's shipper rows."""
    return shippers.modal_region_district(_data(spark, folder).bid_shipper).select(
        BID, F.col("Region").cast("int"), F.col("District").cast("int")
    )


def lead_account_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each bid's lead account by projected list revenue."""
    return shippers.lead_account_by_revenue(_data(spark, folder).shipper_service)


def top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The five accounts with the most projected list revenue per bid."""
    return shippers.top_accounts(_data(spark, folder).shipper_service, 5)


def modal_billing_tier(spark: SparkSession, folder: str) -> DataFrame:
    """One billing tier per service group without multiplying lines."""
    d = _data(spark, folder)
    return shippers.modal_billing_tier(d.service_group, d.shipper_service)


def collapse_target_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Target prices in force, one row per service group."""
    d = _data(spark, folder)
    return targets.collapse_target_prices(readers.scan_target_prices(d.target_price))


# ------------------------------------------------------------ tables


def bid_table(spark: SparkSession, folder: str) -> DataFrame:
    """The bid header table."""
    return _data(spark, folder).bid_table


def service_table(spark: SparkSession, folder: str) -> DataFrame:
    """The service-line table."""
    return _data(spark, folder).service_table


def clean_bids(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned bid table."""
    return _data(spark, folder).clean_bids


def clean_services(spark: SparkSession, folder: str) -> DataFrame:
    """Service lines with their product, unreliable products removed."""
    return _data(spark, folder).clean_services


# ------------------------------------------------------------ product features


def weekly_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly measures of every priced service line."""
    return products.weekly_measures(_data(spark, folder).clean_services)


def product_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly line measures summed per bid and product."""
    return products.product_rollup(_data(spark, folder).weighted_measures, weight=LINE_COPIES)


def product_weighted_means(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue-weighted FedEx share and density per bid and product."""
    return products.product_weighted_means(_data(spark, folder).product_sums)


def product_major_competitor(spark: SparkSession, folder: str) -> DataFrame:
    """The competitor with the most weekly list revenue per bid and product."""
    return products.product_major_competitor(_data(spark, folder).weighted_measures, weight=LINE_COPIES)


def product_billing_tier(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent billing tier per bid and product."""
    return _data(spark, folder).product_tiers


def mode_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly list revenue per bid by product class."""
    return products.mode_revenue_totals(_data(spark, folder).product_sums)


def product_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's share of its bid's weekly list revenue."""
    sums = products.with_bid_totals(_data(spark, folder).product_sums)
    return sums.select(*PRODUCT_KEYS, "List_Rev_Wkly", products.revenue_share().alias("Pct_Product_Rev"))


def mode_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's share of its class revenue within the bid."""
    sums = products.with_bid_totals(_data(spark, folder).product_sums)
    return sums.select(*PRODUCT_KEYS, products.mode_weight().alias("Mode_Weight"))


def _product_features(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).product_features


def center_freight_share(spark: SparkSession, folder: str) -> DataFrame:
    """Freight-to-list ratio per product and the same centred on the bid mean."""
    return _product_features(spark, folder).select(*PRODUCT_KEYS, "Pct_Rev_Freight", "Pct_Rev_Freight_Centered")


def target_incentives(spark: SparkSession, folder: str) -> DataFrame:
    """Incentives implied by the target prices per product."""
    return _product_features(spark, folder).select(
        *PRODUCT_KEYS, "TargetHigh_Inc", "TargetLow_Inc", "Target_High_Incentive"
    )


def product_revenue_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Prior incentive, new-volume share, cost and freight ratios per product."""
    return _product_features(spark, folder).select(
        *PRODUCT_KEYS, "Prior_Incentive", "Pct_New_Vol", "Gross_OR_Ratio", "Pct_Rev_Freight"
    )


def product_competitor_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor flags and competitor-implied incentives per product."""
    return _product_features(spark, folder).select(
        *PRODUCT_KEYS,
        "Comp_FedEx",
        "Comp_3rdparty",
        "Comp_Incentive",
        "Comp_AE_Keyed_Flag",
        "Comp_AE_Keyed_Incentive",
    )


def product_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Product class label and combined bid-product key."""
    return _product_features(spark, folder).select(*PRODUCT_KEYS, "Product_Mode", "BidNumberProduct")


def product_features(spark: SparkSession, folder: str) -> DataFrame:
    """The product feature table."""
    return _product_features(spark, folder)


def product_revenue_competitor(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly list revenue, bid share and main competitor per bid and product,
    straight from the service groups (one line per service-group row)."""
    d = _data(spark, folder)
    return products.product_revenue_competitor(d.service_group, d.service_product)


# ------------------------------------------------------------ bid features


def bid_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly measures summed per bid with the weighted FedEx share."""
    return bid_ops.bid_rollup(_product_features(spark, folder))


def bid_product_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue share per product class and the class-centric flags."""
    return bid_ops.bid_product_mix(_product_features(spark, folder))


def bid_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of squared product revenue shares per bid."""
    return bid_ops.bid_concentration(_product_features(spark, folder))


def bid_major_competitor(spark: SparkSession, folder: str) -> DataFrame:
    """The bid's major competitor from its products' winners."""
    return bid_ops.bid_major_competitor(_product_features(spark, folder))


def bid_revenue_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Prior incentive, new-volume share and label, cost and freight ratios per bid."""
    return bid_ops.bid_revenue_ratios(_product_features(spark, folder))


def bid_competitor_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Bids nearly all against FedEx, or mostly against other carriers."""
    return bid_ops.bid_competitor_flags(_product_features(spark, folder))


def keyed_revenue_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed-price flags and the small-bid flag per bid."""
    return bid_ops.keyed_revenue_flags(_product_features(spark, folder))


def bid_features(spark: SparkSession, folder: str) -> DataFrame:
    """The bid feature table, one row per bid header row, prefixed Bid_."""
    return _data(spark, folder).bid_features


def impute_prior_incentive(spark: SparkSession, folder: str) -> DataFrame:
    """Product prior incentive with conversion bids' gaps set to 0, beside
    the bid-level value as computed. The bid value is a window over the
    bid's product rows, so the product features are built once."""
    d = _data(spark, folder)
    with_bid = bid_ops.with_bid_summary(d.product_features, d.thresholds)
    prod = with_bid.select(
        "BidNumber",
        F.col("_product.Product").alias("Product"),
        F.col("_product.Prior_Incentive").alias("Prior_Incentive"),
        F.col("Prior_Incentive").alias("Bid_Prior_Incentive"),
    )
    joined = prod.join(build.request_reasons(d.clean_bids), on="BidNumber", how="left")
    return impute_prior_incentive_column(joined).select(
        *PRODUCT_KEYS, "Prior_Incentive", "Bid_Prior_Incentive", "Bid_Request_Reason_Descr"
    )


def master_table(spark: SparkSession, folder: str) -> DataFrame:
    """The master pricing table with NULL zone/weight placeholders."""
    return build.master_table(_data(spark, folder))


def master_table_with_zone_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The master pricing table with the zone/weight shares filled in."""
    return build.master_table(_data(spark, folder), with_zone_mix=True)


# ------------------------------------------------------------ inferred stages


def zone_weight_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Package shares by weight band and zone per bid and product."""
    d = _data(spark, folder)
    return inferred.zone_weight_mix(d.zone_weight, d.service_group, d.service_product)


def incentive_cap_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Cap on the offered incentive per bid and product from its revenue band."""
    d = _data(spark, folder)
    rollup = products.product_rollup(d.weighted_measures, weight=LINE_COPIES)
    return inferred.incentive_cap_lookup(rollup, d.incentive_cap)


def accessorial_incentive(spark: SparkSession, folder: str) -> DataFrame:
    """Incentive per bid and accessorial code: that of the greatest break at or
    below the bid's residential share or ground revenue."""
    d = _data(spark, folder)
    measures = inferred.accessorial_measures(
        d.accessorial, bid_ops.bid_product_mix(d.product_sums), products.mode_revenue_totals(d.product_sums)
    )
    breaks = inferred.accessorial_breaks(spark).replace(ACCESSORIAL_BREAK_CODES, subset="Type")
    return inferred.accessorial_incentive(measures, breaks).select(
        BID, F.col("Type").alias("ASY_SVC_TYP_CD"), F.col("measure").alias("Measure"), "Incentive"
    )


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """The bid view cast to its declared type list."""
    return inferred.conform_types(_data(spark, folder).bid)


# ------------------------------------------------------------ extract and write-back


def scan_by_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Service groups of the bids being priced (the bids of the response)."""
    d = _data(spark, folder)
    return readers.scan_by_bid(d.service_group, d.response.select(BID))


def scan_zone_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Zone/weight distribution without all-zone rows, with weight in pounds."""
    return readers.scan_zone_weight(_data(spark, folder).zone_weight)


def ceiling_incentives(spark: SparkSession, folder: str) -> DataFrame:
    """Current incentives of service groups under a ceiling, with service codes."""
    d = _data(spark, folder)
    return ceiling.ceiling_incentives(d.incentive_cell, d.ceiling_service, d.service_group)


def incentive_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The winning rounded price triple per bid and service group."""
    d = _data(spark, folder)
    return publish.incentive_updates(d.response, d.accessorial)


def match_accessorials(spark: SparkSession, folder: str) -> DataFrame:
    """Accessorial lines of rollout bids matched to their accessorial groups."""
    d = _data(spark, folder)
    acy, _ = publish.split_accessorials(publish.rollout_gate(d.response))
    return publish.match_accessorials(acy, d.accessorial)


def write_back_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Incentive cells the write-back would change, with current and new values."""
    d = _data(spark, folder)
    updates = publish.incentive_updates(d.response, d.accessorial, with_count=False)
    return publish.write_back_changes(d.incentive_cell, updates)


def accessorial_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rollout bid: accessorial lines matched to one, several or no group."""
    d = _data(spark, folder)
    acy, _ = publish.split_accessorials(publish.rollout_gate(d.response))
    return publish.accessorial_match_summary(acy, d.accessorial)


def offered_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """What the pricing model's prices would earn per bid and product."""
    d = _data(spark, folder)
    lines = cleaning.attach_product(
        d.service_group.withColumnRenamed("SVC_TYP_CD", "SVM_TYP_CD"), d.product_lookup
    )
    lines = cleaning.drop_unmapped_products(cleaning.drop_unreliable_products(lines))
    return review.offered_revenue(lines, publish.incentive_updates(d.response, d.accessorial, None, with_count=False))


def check_priced_response(spark: SparkSession, folder: str) -> DataFrame:
    """The priced service groups to look at before the write-back, and why."""
    d = _data(spark, folder)
    caps = inferred.incentive_cap_lookup(d.product_sums, d.incentive_cap)
    group_caps = (
        d.group_products.distinct()
        .join(caps, PRODUCT_KEYS)
        .groupBy(F.col("BidNumber").alias(BID), GRP)
        .agg(F.min("Off_Inc_Cap").alias("cap"))
    )
    return review.priced_group_problems(d.response, d.accessorial, d.incentive_cell, group_caps)


def rollout_impact(spark: SparkSession, folder: str, rollout: DataFrame | None = None) -> DataFrame:
    """What each rollout digit would touch. ``rollout`` is a table (Digit, On)."""
    d = _data(spark, folder)
    updates = publish.incentive_updates(d.response, d.accessorial, None, with_count=False)
    return review.rollout_impact(d.incentive_cell, updates, rollout or publish.rollout_table(spark))


def account_bid_history(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier bids of each account on a bid, and how many were won by then."""
    d = _data(spark, folder)
    return history.account_bid_history(d.bid_shipper, d.clean_bids)


def check_raw_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Counts the extracted rows that later stages can't use, by table and problem. The
    rows themselves are written to one table each below ``target``, with their problems."""
    target = target or storage.run_folder(spark, "raw_problems")
    tables = snapshot.extract_tables(spark, folder)
    work = storage.run_folder(spark, "unknown_keys")
    unknown = {p: storage.stored(keys, f"{work}/{p}") for p, keys in raw_checks.unknown_keys(tables).items()}
    found = {
        n: storage.stored(raw_checks.rows_with_problems(tables, n, unknown), f"{target}/{n}.parquet") for n in tables
    }
    return reduce(DataFrame.unionByName, [raw_checks.count_problems(rows, n) for n, rows in found.items()])


def win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Win rates by year, region and category, by number and by revenue, with subtotals."""
    d = _data(spark, folder)
    return reports.win_rates(d.clean_bids, products.product_revenue_competitor(d.service_group, d.service_product))


def reconcile_revenue(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """What became of each bid's list revenue on the way to the master table. The
    lines that drop out are written to ``target``, with the reason."""
    d = _data(spark, folder)
    target = target or storage.run_folder(spark, "revenue_lines")
    lines = reports.line_outcomes(d.service_group, d.shipper_service, d.bid_table, d.product_lookup)
    storage.stored(lines.where("outcome <> 'priced'").drop("copies"), f"{target}/dropped_lines")
    return reports.reconcile_revenue(lines)


# ------------------------------------------------------------ pricing model


def win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each bid is to be won, from the outcomes of decided bids."""
    d = _data(spark, folder)
    bids = storage.stored(build.bids_with_outcome(d), storage.run_folder(spark, "bid_outcomes"))
    model = win_model.fit(bids)
    return bids.select("BidNumber", "won", model.probability().alias("win_probability"))


def similar_bids(spark: SparkSession, folder: str) -> DataFrame:
    """The five decided bids most like each open bid by the features of the win model,
    with their outcome and prior incentive, as comparables for its prices."""
    d = _data(spark, folder)
    work = storage.run_folder(spark, "similar_bids")
    bids = storage.stored(build.bids_with_outcome(d), f"{work}/bids")
    model, _ = win_model.measure(bids)
    placed = bids.select(F.col("BidNumber").alias("bid"), "won", F.array(*model.scaled()).alias("position"))
    opened = placed.join(build.open_bids(d.clean_bids).withColumnRenamed(BID, "bid"), "bid", "left_semi")
    found = similar.similar_bids(
        opened.drop("won"), placed.where("won is not null").drop("won"), len(model.features), work
    )
    others = bids.select(F.col("BidNumber").alias("other"), "won", "Prior_Incentive")
    return found.join(others, "other").select(
        F.col("bid").alias("BidNumber"),
        F.col("rank").alias("rank_in_bid"),
        F.col("other").alias("Similar_Bid"),
        "distance",
        "won",
        "Prior_Incentive",
    )


def recommend_incentives(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The incentive with the highest expected margin for each product of the open
    bids. The prices are also written to ``target`` as lines for each service group,
    which ``publish_incentives`` can read as its response table."""
    d = _data(spark, folder)
    target = target or storage.run_folder(spark, "recommended")
    offered = win_model.offered_incentives(d.incentive_cell)
    bids = storage.stored(build.bids_with_outcome(d).join(offered, "BidNumber", "left"), f"{target}/bids")
    model = win_model.fit(bids, (*win_model.WIN_FEATURES, win_model.OFFERED))
    opened = storage.stored(build.open_bids(d.clean_bids), f"{target}/open_bids")
    chosen = BidData(spark, folder, bids=opened)
    caps = inferred.incentive_cap_lookup(chosen.product_sums, d.incentive_cap).select(*PRODUCT_KEYS, "Off_Inc_Cap")
    candidates = chosen.product_features.join(caps, PRODUCT_KEYS, "left").join(
        bids.select("BidNumber", F.struct("*").alias("bid")), "BidNumber"
    )
    prices = storage.stored(recommend.recommend_incentives(candidates, model), f"{target}/prices")
    lines = recommend.priced_response(prices, chosen.group_products, products.product_mode())
    storage.stored(lines, f"{target}/response.parquet")
    return prices


def model_input_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every feature of every bid and product, averages in place of missing values.
    The model reads the wide table, one column per feature, from ``target``."""
    target = target or storage.run_folder(spark, "model_input")
    wide = storage.stored(model_input.wide_features(_data(spark, folder)), f"{target}/with_gaps")
    averages = model_input.feature_averages(wide)
    storage.stored(model_input.fill_with_averages(wide, averages), f"{target}/features")
    return model_input.long_features(wide, averages)


REFRESHED_COLUMNS = (
    "List_Rev_Wkly",
    "List_Rev_Freight_wkly",
    "Marginal_Cost_wkly",
    "Total_Volume_wkly",
    "Pct_Product_Rev",
    "Prior_Incentive",
    "Pct_New_Vol",
    "Gross_OR_Ratio",
    "TargetLow_Inc",
    "TargetHigh_Inc",
    "Comp_Incentive",
    "recomputed",
)


def refresh_features(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stores the features of the previous extract, then brings them up to date by
    computing only the bids whose rows changed since."""
    target = target or storage.run_folder(spark, "features")
    now, before = _data(spark, folder), BidData(spark, folder, prefix=PREVIOUS)
    refresh.store_features(before, f"{target}/previous")
    changed = refresh.changed_bids(now, before)
    features, _ = refresh.refresh_features(now, changed, f"{target}/previous", f"{target}/current")
    return features.select(*PRODUCT_KEYS, *REFRESHED_COLUMNS)


# ------------------------------------------------------------ jobs that write


def publish_incentives(spark: SparkSession, folder: str, rollout: DataFrame | None = None) -> DataFrame:
    """Writes the next state of the incentive table (and the matched
    accessorial lines beside it) to a new folder of this run, never over
    the table being read, and returns the written table. ``rollout`` is a
    table (Digit, On) of the last digits of the bid numbers that take part."""
    d = _data(spark, folder)
    out = storage.run_folder(spark, "incentive_cell_next")
    next_cells, matched = publish.publish_incentives(
        d.incentive_cell, d.response, d.accessorial, rollout or DEFAULT_ROLLOUT
    )
    next_cells.write.mode("errorifexists").parquet(f"{out}/incentive_cell")
    matched.write.mode("errorifexists").parquet(f"{out}/matched_accessorials")
    return spark.read.parquet(f"{out}/incentive_cell")


def publish_incentives_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Streams the response table of the folder, one file or many, through the
    incremental write-back and returns the resulting incentive table. A later
    run with the same ``work`` folder resumes after the files already read."""
    d = _data(spark, folder)
    work = work or storage.run_folder(spark, "incentive_stream")
    stream = publish_stream.read_response_stream(spark, f"{folder}/response.parque[t]", file_glob="*.parquet")
    query = publish_stream.start_winner_stream(stream, d.accessorial, f"{work}/winners", f"{work}/checkpoint")
    query.awaitTermination()
    next_cells = publish_stream.publish_from_winners(spark, d.incentive_cell, f"{work}/winners")
    next_cells.write.mode("overwrite").parquet(f"{work}/incentive_cell")
    return spark.read.parquet(f"{work}/incentive_cell")


def extract_bid_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Extracts the eight views of all bids to the snapshot folder ``target``,
    replacing an earlier snapshot there, and returns per table its row and bid
    counts. The other jobs can start from that folder."""
    target = target or f"{storage.checkpoint_root(spark)}/snapshot"
    return snapshot.extract_bid_tables(spark, folder, target)


def snapshot_versions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Saves the previous and the current extract as two versions below ``root``, and
    counts the rows and bids of every version and table there."""
    root = root or storage.run_folder(spark, "versions")
    for prefix in (PREVIOUS, ""):
        versions.save_version({n: readers.read_table(spark, folder, prefix + n) for n in PREVIOUS_TABLES}, root)
    known = versions.versions(spark, root)
    counts = [
        snapshot.table_counts(snapshot.read_snapshot(spark, versions.version_folder(spark, root, v), PREVIOUS_TABLES))
        .select(F.lit(v).alias("version"), "*", F.lit(v == known[-1]).alias("is_current"))
        for v in known
    ]
    return reduce(DataFrame.unionByName, counts)


def extract_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of bid numbers with similar numbers of rows, to extract them in parallel."""
    return ranges.extract_ranges(snapshot.extract_tables(spark, folder))


def publish_incentives_by_digit(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The write-back on a table stored by the bids' last digit: only the files of the
    digits in the rollout are replaced. Without ``store``, one is made from the table."""
    d = _data(spark, folder)
    if store is None:
        store = storage.run_folder(spark, "incentive_store")
        incentive_store.create_store(d.incentive_cell, store)
    incentive_store.publish_to_store(spark, store, d.response, d.accessorial)
    return incentive_store.read_store(spark, store)


def validate_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Row count per bid and extracted table, with the empty flag."""
    return snapshot.validate_extract(snapshot.extract_tables(spark, folder))


def snapshot_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the extracted tables to a snapshot folder of this run, reads
    them back and reports whether each came back unchanged."""
    tables = snapshot.extract_tables(spark, folder)
    return snapshot.snapshot_roundtrip(spark, tables, storage.run_folder(spark, "snapshot"))


def prepare_open_bids(spark: SparkSession, folder: str, bids=None, target: str | None = None) -> DataFrame:
    """Extracts the given bids (by default the open ones) to the snapshot folder
    ``target``, replacing an earlier snapshot there, and returns their pricing
    rows, built from the snapshot, with the number of tables each bid lacks."""
    target = target or f"{storage.checkpoint_root(spark)}/open_bids"
    if bids is None:
        bids = build.open_bids(_data(spark, folder).clean_bids)
    if isinstance(bids, DataFrame):
        chosen = snapshot.snapshot_path(target, "_bids")
        bids.select(BID).distinct().write.mode("overwrite").parquet(chosen)
        bids = spark.read.parquet(chosen)
    snapshot.extract_bid_tables(spark, folder, target, bids)
    empty = (
        spark.read.parquet(snapshot.snapshot_path(target, "_validation"))
        .groupBy(F.col(BID).alias("BidNumber"))
        .agg(F.count_if("is_empty").cast("int").alias("empty_tables"))
    )
    return build.pricing_rows(BidData(spark, target, lookups=folder)).join(empty, "BidNumber", "left")
