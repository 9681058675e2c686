"""Plain CSV files are read by many tasks; records that span lines still come out whole.
The rows are made up for the tests."""

from __future__ import annotations

from bidlens.sources.readers import csv_reader, has_open_quotes, scan_csv_lookup

HEADER = "Product,SVM_TYP_CD,MVM_DRC_CD,SVC_FEA_TYP_CD\n"


def test_plain_file_is_split_and_equals_a_read_in_one_piece(spark, tmp_path):
    path = tmp_path / "plain.csv"
    path.write_text(HEADER + "".join(f'"say ""{i}"", twice", x{i} ,"",\n' for i in range(3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        split, whole = scan_csv_lookup(spark, str(path)), csv_reader(spark).csv(str(path))
        assert split.rdd.getNumPartitions() > 3 and whole.rdd.getNumPartitions() == 1
        assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect()))
        assert split.count() == 3000 and split.first()["Product"] == 'say "0", twice'
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_record_that_spans_lines_is_one_record(spark, tmp_path):
    path = tmp_path / "broken.csv"
    path.write_text(HEADER + '"two\nlines",a,b,c\nplain,a,b,c\n')
    assert has_open_quotes(spark, str(path))
    assert sorted(r["Product"] for r in scan_csv_lookup(spark, str(path)).collect()) == ["plain", "two\nlines"]
