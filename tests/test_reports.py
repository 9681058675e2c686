"""Laws of the reports: every bid and every line is counted, and priced revenue is that
of the bid features."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidlens.operators import raw_checks
from bidlens.plans import queries as q
from bidlens.sources import storage


def test_grand_total_counts_every_bid_once(spark, odd_dir):
    rates = q.win_rates(spark, odd_dir).collect()
    (total,) = [r for r in rates if (r["Proposed_Year"], r["Region"], r["Category"]) == ("ALL",) * 3]
    assert total["bids"] == q.clean_bids(spark, odd_dir).select("BidNumber").distinct().count()
    assert total["bids"] == sum(r["bids"] for r in rates if r["Region"] == r["Category"] == "ALL" != r["Proposed_Year"])


def test_rows_with_problems_are_set_aside_with_them(spark, odd_dir, tmp_path):
    counts = q.check_raw_rows(spark, odd_dir, str(tmp_path / "problems")).collect()
    assert {"bad_date", "bad_weight", "unknown_zone", "unknown_group"} <= {r["problem"] for r in counts}
    for r in counts:
        rows = spark.read.parquet(str(tmp_path / f"problems/{r['table_name']}.parquet"))
        assert rows.where(F.array_contains("problems", r["problem"])).count() == r["row_count"]


def test_lines_and_revenue_are_accounted_for(spark, sf0001, tmp_path):
    rows = q.reconcile_revenue(spark, sf0001, str(tmp_path / "lines")).collect()
    assert sum(r["lines"] for r in rows) == spark.read.parquet(f"{sf0001}/service_group.parquet").count()
    dropped = spark.read.parquet(str(tmp_path / "lines/dropped_lines"))
    assert dropped.count() == sum(r["lines"] for r in rows if r["outcome"] != "priced")
    priced = {r["BidNumber"]: r["Master_Rev_Wkly"] for r in rows if r["outcome"] == "priced"}
    # A line without revenue counts a cent in the features.
    for r in q.bid_rollup(spark, sf0001).where("List_Rev_Wkly is not null").collect():
        if r["BidNumber"] in priced:
            assert r["List_Rev_Wkly"] == pytest.approx(priced[r["BidNumber"]], abs=0.5)


def test_rows_are_checked_where_they_are_read(spark, tmp_path, capsys):
    def table(rows, columns):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))

    owners = {
        "bid": table([("b", None, None, None), (None,) * 4], ("NVP_BID_NR", *raw_checks.RAW_DATES)),
        "service_group": table([("b", "1"), ("b", None), ("c", "1")], ("NVP_BID_NR", "SVC_GRP_NR")),
        "bid_shipper": table([("b", "s")], ("NVP_BID_NR", "SHR_AC_NR")),
    }
    lines = [("b", "1", "s"), ("b", None, "s"), ("b", "1", None), ("c", "1", "s"), ("c", "1", "s"), ("b", "2", "s")]
    tables = owners | {"shipper_service": table(lines, ("NVP_BID_NR", "SVC_GRP_NR", "SHR_AC_NR"))}
    unknown = {p: storage.stored(keys, str(tmp_path / p)) for p, keys in raw_checks.unknown_keys(tables).items()}
    rows = raw_checks.rows_with_problems(tables, "shipper_service", unknown)
    rows.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    found = rows.collect()
    assert sorted((tuple(r)[:3], r["problems"]) for r in found if None not in tuple(r)[:3]) == [
        (("b", "2", "s"), ["unknown_group"]),
        (("c", "1", "s"), ["unknown_bid", "unknown_account"]),
        (("c", "1", "s"), ["unknown_bid", "unknown_account"]),
    ]
    assert {tuple(r)[:3]: r["problems"] for r in found if None in tuple(r)[:3]} == {
        ("b", None, "s"): ["unknown_group"],
        ("b", "1", None): ["unknown_account"],
    }
