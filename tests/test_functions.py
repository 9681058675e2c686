"""Column helpers on small rows built here, odd values included: NULLs,
NaN, zero denominators, ties, stray spaces and text that is not a number
or date."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from bidlens.functions import (
    best_by,
    best_of_named,
    flag,
    floor_at_zero,
    named_sum_and_presence,
    nan_to_null,
    parse_decimal_text,
    parse_timestamp_text,
    safe_div,
    strip_outer_whitespace,
    whole_days,
    zero_to_cent,
)
from bidlens.operators.cleaning import request_reason, win_flag
from bidlens.operators.headers import decode_category
from bidlens.operators.inferred import accessorial_breaks, accessorial_incentive
from bidlens.sources.readers import weight_in_pounds


def test_null_aware_arithmetic(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (1.0, 0.0), (None, 2.0), (1.0, None), (float("nan"), 1.0), (-3.0, 1.0), (0.0, 1.0)],
        "a double, b double",
    )
    rows = df.select(
        safe_div("a", "b").alias("ratio"),
        floor_at_zero("a").alias("floor"),
        flag(F.col("a") > 0).alias("flag"),
        zero_to_cent("a").alias("cent"),
        nan_to_null("a").alias("clean"),
    ).collect()
    assert [r.ratio for r in rows][:4] == [0.5, None, None, None]
    assert rows[2].floor is None and rows[5].floor == 0.0 and rows[0].floor == 1.0
    assert [r.flag for r in rows] == [1, 1, 0, 1, 1, 0, 0]
    assert rows[6].cent == 0.01 and rows[2].cent is None
    assert rows[4].clean is None and rows[0].clean == 1.0
    assert math.isnan(rows[4].ratio)


def test_best_by_ranks_null_scores_last_and_breaks_ties_by_value(spark):
    df = spark.createDataFrame(
        [
            ("g1", "b", 5.0),
            ("g1", "a", 5.0),
            ("g1", "c", 1.0),
            ("g2", "x", None),
            ("g2", "y", 0.0),
            ("g3", None, 9.0),
            ("g4", "z", None),
        ],
        "g string, v string, s double",
    )
    got = dict(df.groupBy("g").agg(best_by("v", "s").alias("best")).collect())
    assert got == {"g1": "a", "g2": "y", "g3": None, "g4": "z"}


def test_best_of_named_agrees_with_best_by(spark):
    df = spark.createDataFrame(
        [
            ("g1", "FedEx", 3.0),
            ("g1", "Other", 3.0),
            ("g2", "Other", None),
            ("g2", "FedEx", None),
            ("g3", "Other", None),
            ("g4", "FedEx", 1.0),
            ("g4", "FedEx", None),
            ("g4", "Other", 0.5),
        ],
        "g string, c string, rev double",
    )
    names = ("FedEx", "Other")
    aggs = named_sum_and_presence("c", "rev", names, "_t")
    one_pass = dict(
        df.groupBy("g")
        .agg(*[a.alias(n) for n, a in aggs.items()])
        .select("g", best_of_named(names, "_t").alias("best"))
        .collect()
    )
    two_level = dict(
        df.groupBy("g", "c").agg(F.sum("rev").alias("r")).groupBy("g").agg(best_by("c", "r").alias("best")).collect()
    )
    assert one_pass == two_level == {"g1": "FedEx", "g2": "FedEx", "g3": "Other", "g4": "FedEx"}


def test_text_parsing(spark):
    df = spark.createDataFrame(
        [(" 12.5 ",), ("1e3",), ("abc",), (None,), (".5",), ("-7",), ("1.2.3",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_decimal_text("t")).collect()]
    assert got == [12.5, None, None, None, 0.5, -7.0, None]


def test_timestamp_parsing_and_whole_days(spark):
    df = spark.createDataFrame(
        [
            ("2024-03-01", "2024-03-11 00:00:00"),
            (" 2024-02-30 ", "2024-03-01"),
            ("1500-01-01", "2024-01-01"),
            ("01/02/2024", "2024-01-01"),
            ("2024-03-02 02:00:00", "2024-03-02 00:00:00"),
            (None, "2024-01-01"),
        ],
        "a string, b string",
    )
    rows = df.select(
        parse_timestamp_text("a").alias("a"),
        whole_days(parse_timestamp_text("a"), parse_timestamp_text("b")).alias("days"),
    ).collect()
    assert rows[0].a == dt.datetime(2024, 3, 1) and rows[0].days == 10
    assert rows[1].a is None and rows[2].a is None and rows[3].a is None
    assert rows[4].days == -1
    assert rows[5].days is None


def test_weight_in_pounds(spark):
    df = spark.createDataFrame(
        [("16", "OZ"), ("2.345", "LB"), ("3", None), ("x", "LB"), (None, "OZ"), (" 8 ", "oz")],
        "w string, u string",
    )
    got = [r[0] for r in df.select(weight_in_pounds("w", "u")).collect()]
    assert got[0] == 1.0
    assert got[1] == 2.35
    assert got[2] == 3.0
    assert got[3] is None and got[4] is None
    assert got[5] == 8.0


def test_code_decoding(spark):
    df = spark.createDataFrame(
        [("A", "1", 1), ("R", " 3 ", 4), ("P", "2.0", 9), (None, "x", None), ("O", None, 2)],
        "s string, r string, c int",
    )
    rows = df.select(
        win_flag("s").alias("win"), request_reason("r").alias("reason"), decode_category("c").alias("cat")
    ).collect()
    assert [r.win for r in rows] == ["1", "0", "Unclassified", "Unclassified", "1"]
    assert [r.reason for r in rows] == ["RETENTION", "CONVERSION", "PENETRATION", "Other", "Other"]
    assert [r.cat for r in rows] == ["National", "Small", "Not known", "Not known", "Major"]


def test_strip_outer_whitespace(spark):
    df = spark.createDataFrame([("  FedEx\t",), ("\nOther \r\n",), ("a b",), (None,)], "t string")
    assert [r[0] for r in df.select(strip_outer_whitespace("t")).collect()] == ["FedEx", "Other", "a b", None]


def test_accessorial_incentive_takes_the_greatest_break_at_or_below(spark):
    breaks = accessorial_breaks(spark, [("RES", 0.1, 0.0), ("RES", 0.27, 0.25), ("RES", 0.35, 0.5)])
    measures = spark.createDataFrame(
        [
            ("B1", "RES", 0.05),
            ("B2", "RES", 0.1),
            ("B3", "RES", 0.3),
            ("B4", "RES", 0.35),
            ("B5", "RES", 9.0),
            ("B6", "RES", None),
            ("B7", "XYZ", 0.3),
        ],
        "NVP_BID_NR string, Type string, measure double",
    )
    got = {r.NVP_BID_NR: (r.Break, r.Incentive) for r in accessorial_incentive(measures, breaks).collect()}
    assert got == {
        "B1": (None, 0.0),
        "B2": (0.1, 0.0),
        "B3": (0.27, 0.25),
        "B4": (0.35, 0.5),
        "B5": (0.35, 0.5),
        "B6": (None, None),
        "B7": (None, None),
    }
