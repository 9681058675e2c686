"""Edge cases worked by hand on small rows built from the declared schemas:
per-bid target factors, lead-account rules, shipper fan-out, stale-proposal
ageing and day counts, dirty dates and reason codes, half-up rounding and
the write-back's tuple rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bidlens.operators import cleaning, publish, services, shippers, targets
from bidlens.sources.schemas import SCHEMAS


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_each_bid_keeps_the_targets_of_its_own_highest_factor(spark):
    rows = [
        {"NVP_BID_NR": "B1", "SVC_GRP_NR": "G1", "TRG_PSE_FCR_NR": 1, "SVC_TRG_HI_RNG_A": 5.0},
        {"NVP_BID_NR": "B2", "SVC_GRP_NR": "G1", "TRG_PSE_FCR_NR": 2, "SVC_TRG_HI_RNG_A": 7.0},
        {"NVP_BID_NR": "B2", "SVC_GRP_NR": "G2", "TRG_PSE_FCR_NR": 1, "SVC_TRG_HI_RNG_A": 9.0},
    ]
    got = {(r.NVP_BID_NR, r.SVC_GRP_NR): r.SVC_TRG_HI_RNG_A for r in targets.collapse_target_prices(frame(spark, "target_price", rows)).collect()}
    assert got == {("B1", "G1"): 5.0, ("B2", "G1"): 7.0}


def test_lead_account_rules(spark):
    rows = [
        {"NVP_BID_NR": "B1", "SVC_GRP_NR": "G1", "SHR_AC_NR": "000001", "SHR_PJT_WVL_QY": 1.0, "SHR_PJT_GRS_RPP_A": 1.0},
        {"NVP_BID_NR": "B1", "SVC_GRP_NR": "G1", "SHR_AC_NR": "000002", "SHR_PJT_WVL_QY": 10.0, "SHR_PJT_GRS_RPP_A": 5.0},
    ]
    shipper_rows = frame(spark, "shipper_service", rows)
    assert shippers.lead_account(shipper_rows, "lowest").first().LeadAccount == "000001"
    assert shippers.lead_account(shipper_rows, "revenue").first().LeadAccount == "000002"


def test_three_shipper_rows_give_three_lines_unless_fanout_is_off(spark):
    group = frame(spark, "service_group", [{"NVP_BID_NR": "B1", "SVC_GRP_NR": "G1", "BID_UPS_PJT_WVL_QY": 4.0}])
    rows = [{"NVP_BID_NR": "B1", "SVC_GRP_NR": "G1", "SHR_AC_NR": a, "RA_TRI_NR": t} for a, t in (("1", 2), ("2", 2), ("3", 1))]
    shipper_rows = frame(spark, "shipper_service", rows)
    no_targets = frame(spark, "target_price", [])
    fanned = services.service_table(group, shipper_rows, no_targets)
    assert fanned.count() == 3 and fanned.agg(F.sum("Volume")).first()[0] == 12.0
    single = services.service_table(group, shipper_rows, no_targets, fanout=False).collect()
    assert len(single) == 1 and single[0].Volume == 4.0 and single[0].Billing_Tier == 2


def test_stale_proposals_day_counts_dates_and_reasons(spark):
    rows = [
        ("B1", "P", "2024-03-31", "2024-01-01", "2024-01-01", "1.0"),
        ("B2", "P", "2024-04-01", "2024-01-01", "2024-01-01", "1.5"),
        ("B3", "P", "2024-03-02 00:00:00", "2024-03-02 02:00:00", "2024-03-01", "x"),
        ("B4", "A", "junk", "9999-12-31", None, None),
    ]
    header = spark.createDataFrame(
        [(b, s, sd, pd, ini, "National", 1, 2, "000001", reason) for b, s, sd, pd, ini, reason in rows],
        "BidNumber string, Status string, StatusDate string, ProposedDate string, InitiationDate string, "
        "Category string, Region int, District int, LeadAccount string, RequestReason string",
    )
    got = {r.BidNumber: r for r in cleaning.clean_bids(header).collect()}
    assert (got["B1"].Proposed_Lag, got["B1"].Status_Updated) == (90, "P")
    assert (got["B2"].Proposed_Lag, got["B2"].Status_Updated) == (91, "R")
    assert got["B3"].Proposed_Lag == -1
    assert got["B4"].StatusDate is None and got["B4"].ProposedDate is None and got["B4"].Proposed_Lag is None
    assert got["B1"].StatusDate == dt.datetime(2024, 3, 31)
    assert [got[b].Request_Reason_Descr for b in ("B1", "B2", "B3", "B4")] == ["RETENTION", "Other", "Other", "Other"]
    assert (got["B2"].Win_Flag, got["B2"].Win_Flag_Updated, got["B4"].Win_Flag) == ("Unclassified", "0", "1")
    without_reason = cleaning.clean_bids(header.drop("RequestReason")).select("Request_Reason_Descr").distinct().collect()
    assert [r[0] for r in without_reason] == ["RETENTION"]


def test_write_back_rounds_half_up_and_the_greatest_triple_wins(spark):
    lines = [
        {"NVP_BID_NR": "B1", "SVC_GRP_NR": "G1", "Incentive_Freight": 0.5005, "Target_Low": 0.1, "Target_High": 0.9},
        {"NVP_BID_NR": "B1", "SVC_GRP_NR": "G1", "Incentive_Freight": 0.4, "Target_Low": 0.2, "Target_High": 0.8},
        {"NVP_BID_NR": "B1", "SVC_GRP_NR": "G2", "Incentive_Freight": 0.3, "Target_Low": None, "Target_High": 0.8},
        {"NVP_BID_NR": "B2", "SVC_GRP_NR": "G1", "Incentive_Freight": 0.7, "Target_Low": 0.1, "Target_High": 0.9},
    ]
    cells = [
        {"NVP_BID_NR": "B1", "SVC_GRP_NR": "G1", "NCV_DTR_DAT_TYP_CD": "P", "RCM_NCV_QY": 0.0},
        {"NVP_BID_NR": "B1", "SVC_GRP_NR": "G1", "NCV_DTR_DAT_TYP_CD": "C", "RCM_NCV_QY": 0.0},
        {"NVP_BID_NR": "B1", "SVC_GRP_NR": "G2", "NCV_DTR_DAT_TYP_CD": "P", "RCM_NCV_QY": 0.0},
        {"NVP_BID_NR": "B2", "SVC_GRP_NR": "G1", "NCV_DTR_DAT_TYP_CD": "P", "RCM_NCV_QY": 0.0},
    ]
    accessorial = frame(spark, "accessorial", [])
    nxt, _ = publish.publish_incentives(frame(spark, "incentive_cell", cells), frame(spark, "response", lines), accessorial)
    got = sorted((r.NVP_BID_NR, r.SVC_GRP_NR, r.NCV_DTR_DAT_TYP_CD, r.RCM_NCV_QY, r.NCV_MIN_QY, r.NCV_MAX_QY) for r in nxt.collect())
    assert got == [
        ("B1", "G1", "C", 0.0, None, None),
        ("B1", "G1", "P", 0.501, 0.1, 0.9),
        ("B1", "G2", "P", 0.0, None, None),
        ("B2", "G1", "P", 0.0, None, None),
    ]
