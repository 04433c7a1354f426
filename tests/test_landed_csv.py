"""CSV landing: per-file headers in any order and case, layered writes and baseline loading."""

import os
import tempfile

from pyspark.sql import functions as F

from marketweave.operators.clean import clean_daily_bars
from marketweave.sources.landed_csv import coalesce_duplicate_columns, load_baseline, read_layer, scan_landed_csv, write_layer


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_scan_binds_columns_by_each_files_header(spark):
    folder = tempfile.mkdtemp(prefix="mw-csv-")
    # Made-up landed files: different column orders, an Adj Close column in one only,
    # a second header level, a repeated header line and a junk value.
    _write(folder, "AAA.NS_raw.csv", "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,10,12,9,11,10.5,100.0\n2024-01-03,11,13,10,12,11.5,n/a\n")
    _write(folder, "^BBB_raw.csv", "Price,Close,High,Low,Open,Volume\nTicker,^BBB,^BBB,^BBB,^BBB,^BBB\nDate,,,,,\n2024-01-02,20,21,19,19.5,7\nPrice,Close,High,Low,Open,Volume\n")
    landed = scan_landed_csv(spark, folder)
    bars = {(r.ticker, str(r.date)): r for r in clean_daily_bars(landed).collect()}
    assert set(bars) == {("AAA.NS", "2024-01-02"), ("^BBB", "2024-01-02")}
    a, b = bars[("AAA.NS", "2024-01-02")], bars[("^BBB", "2024-01-02")]
    assert (a.open, a.close, a.adj_close, a.volume) == (10.0, 11.0, 10.5, 100.0)
    assert (b.open, b.close, b.adj_close, b.volume) == (19.5, 20.0, None, 7.0)
    assert landed.where(F.col("source_file") == "^BBB_raw.csv").count() == 5


def test_quoted_fields_keep_their_commas(spark):
    folder = tempfile.mkdtemp(prefix="mw-csv-")
    _write(folder, "Q.NS_raw.csv", 'Date,"Note, free",Close,Volume\n2024-01-02,"a ""b"", c",11,"1,000"\n')
    row = scan_landed_csv(spark, folder).where(F.col("bar_time") == "2024-01-02").first()
    assert (row.close, row.volume) == ("11", "1,000")


def test_lines_of_one_file_can_name_their_landings(spark):
    folder = tempfile.mkdtemp(prefix="mw-csv-")
    # Made-up file: the correction landed later but stands first, and a header line landed once more.
    _write(folder, "L.NS_raw.csv", "Date,load_id,landed_at,Open,High,Low,Close,Volume\n2024-01-02,9,2024-01-09T12:00:00+05:30,1,1,1,2,5\n"
           "2024-01-02,3,2024-01-03T12:00:00.000001Z,1,1,1,1,5\nDate,3,2024-01-03T12:00:00Z,Open,High,Low,Close,Volume\n")
    landed = scan_landed_csv(spark, folder)
    assert [(r.date.isoformat(), r.close) for r in clean_daily_bars(landed).collect()] == [("2024-01-02", 2.0)]
    times = landed.where(F.col("bar_time") != "Date").select("load_id", F.unix_micros("landed_at")).collect()
    assert sorted(map(tuple, times)) == [(3, 1704283200000001), (9, 1704781800000000)]


def test_a_folder_can_name_the_file(spark):
    folder = tempfile.mkdtemp(prefix="mw-csv-")
    names = ["^IX_raw.csv", "A&B+C.NS_raw.csv", "50%_raw.csv"]
    lines = spark.createDataFrame([(n, "Date,Close\n2024-01-02,1") for n in names], "source_file string, value string")
    lines.write.partitionBy("source_file").text(os.path.join(folder, "landed"))
    landed = scan_landed_csv(spark, os.path.join(folder, "landed")).where(F.col("close") == "1")
    assert sorted(r.source_file for r in landed.collect()) == sorted(names)


def test_layer_round_trip_and_partial_rewrite(spark):
    folder = tempfile.mkdtemp(prefix="mw-layer-")
    schema = "date date, close double, ticker string"
    df = spark.createDataFrame([("2024-01-02", 1.0, "A&B.NS"), ("2024-01-02", 2.0, "C")], "d string, close double, ticker string").select(
        F.col("d").cast("date").alias("date"), "close", "ticker"
    )
    path = os.path.join(folder, "cleaned")
    write_layer(df, path)
    write_layer(df.where(F.col("ticker") == "C").withColumn("close", F.lit(3.0)), path)
    back = sorted((r.ticker, r.close) for r in read_layer(spark, path, schema).collect())
    assert back == [("A&B.NS", 1.0), ("C", 3.0)]


def test_duplicate_columns_fold_left_to_right(spark):
    df = spark.createDataFrame([(None, 2.0, 3.0), (1.0, None, 5.0)], "`close` double, `close.1` double, `open` double")
    out = coalesce_duplicate_columns(df)
    assert out.columns == ["close", "open"]
    assert [r.close for r in out.collect()] == [2.0, 1.0]


def test_baseline_by_extension(spark):
    folder = tempfile.mkdtemp(prefix="mw-base-")
    df = spark.createDataFrame([("A", 1.0)], "ticker string, sma_20 double")
    df.write.parquet(os.path.join(folder, "b.parquet"))
    df.write.json(os.path.join(folder, "b.json"))
    df.write.csv(os.path.join(folder, "b.csv"))
    assert load_baseline(spark, os.path.join(folder, "b.parquet")).count() == 1
    assert load_baseline(spark, os.path.join(folder, "b.json")).collect()[0].sma_20 == 1.0
    assert load_baseline(spark, os.path.join(folder, "b.csv")) is None
    assert load_baseline(spark, os.path.join(folder, "missing.parquet")) is None
