"""CSV lookups and CSV folder ingest on small rows built here, odd values
included: outer spaces, an embedded comma, an empty text, a repeated row,
a plain file beside a folder written by Spark, and a file that is no CSV."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from bidlens.sources import storage
from bidlens.sources.ingest import csv_entries, ingest_csv_directory
from bidlens.sources.jdbc import apply_declared_schema
from bidlens.sources.readers import scan_csv_lookup

LOOKUP_ROWS = [
    ("GND_Com", "GND", "1", "A"),
    ("Unknown", None, "4", "C"),
    (" 1DA ", "AIR", "2", "B"),
    ("Air, CWT", "AIR", "3", ""),
    ("GND_Com", "GND", "1", "A"),
]


def _lookup(spark):
    return spark.createDataFrame(LOOKUP_ROWS, "Product string, SVM_TYP_CD string, MVM_DRC_CD string, SVC_FEA_TYP_CD string")


def _write_csv(df, path):
    df.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)


def test_scan_csv_lookup_keeps_text_and_matches_columns_by_header(spark):
    folder = storage.run_folder(spark, "lookup-test")
    lookup = _lookup(spark)
    _write_csv(lookup.select(*reversed(lookup.columns)), f"{folder}/service_product.csv")
    got = sorted(tuple(r) for r in scan_csv_lookup(spark, f"{folder}/service_product.csv").collect())
    assert got == sorted(LOOKUP_ROWS)
    assert scan_csv_lookup(spark, f"{folder}/service_product.csv").columns == list(lookup.columns)


def test_scan_csv_lookup_of_missing_file_is_an_error(spark):
    with pytest.raises(AnalysisException):
        scan_csv_lookup(spark, f"{storage.run_folder(spark, 'missing')}/service_product.csv").collect()


def test_ingest_names_tables_by_entry_and_ignores_other_files(spark):
    folder = storage.run_folder(spark, "ingest-test")
    _write_csv(_lookup(spark), f"{folder}/service_product.csv")
    caps = spark.createDataFrame(
        [(1, "GND_Com", 0.0, 100.0, 0.3), (2, "GND_Com", 100.0, 1e9, 0.4)],
        "row_id bigint, Product string, Min_List_Rev_Wkly double, Max_List_Rev_Wkly double, Off_Inc_Cap double",
    )
    _write_csv(caps, f"{folder}/incentive_cap.v2.csv")
    spark.createDataFrame([("a,b",), ("1,2",)], "value string").coalesce(1).write.text(f"{folder}/plain_text")
    spark.createDataFrame([("not a table",)], "value string").write.text(f"{folder}/notes.txt")

    assert [name for name, _ in csv_entries(spark, folder)] == ["incentive_cap", "service_product"]

    target = storage.run_folder(spark, "ingest-target")
    first = sorted(tuple(r) for r in ingest_csv_directory(spark, folder, target).collect())
    assert first == [("incentive_cap", 2), ("service_product", 5)]
    again = sorted(tuple(r) for r in ingest_csv_directory(spark, folder, target).collect())
    assert again == first

    loaded_caps = spark.read.parquet(f"{target}/incentive_cap")
    assert dict((f.name, f.dataType.simpleString()) for f in loaded_caps.schema)["Off_Inc_Cap"] == "double"
    assert sorted(tuple(r) for r in loaded_caps.collect()) == sorted(tuple(r) for r in caps.collect())
    assert "_c0" not in spark.read.parquet(f"{target}/service_product").columns


def test_declared_schema_is_applied_by_name_ignoring_case(spark):
    raw = spark.createDataFrame(
        [("x", "GND", "1", "A", "GND_Com")], "extra string, SVM_TYP_CD string, mvm_drc_cd string, SVC_FEA_TYP_CD string, PRODUCT string"
    )
    got = apply_declared_schema(raw, "service_product")
    assert got.columns == ["Product", "SVM_TYP_CD", "MVM_DRC_CD", "SVC_FEA_TYP_CD"]
    assert tuple(got.first()) == ("GND_Com", "GND", "1", "A")
    with pytest.raises(ValueError):
        apply_declared_schema(raw.drop("PRODUCT"), "service_product")
    assert apply_declared_schema(raw, "not_declared").columns == raw.columns
