from datetime import datetime

from marketweave.operators import clean as cl

SCHEMA = (
    "source_file string, load_id bigint, landed_at timestamp, bar_time string, open string, high string, "
    "low string, close string, adj_close string, volume string"
)
T1, T2 = datetime(2024, 1, 2, 13), datetime(2024, 1, 3, 13)

# Made-up landed rows: a corrected re-landing, an exact repeat, a header line,
# a 'NaT' date, junk values and padded text.
ROWS = [
    ("ABC.NS_raw.csv", 1, T1, "2024-01-01", "10", "11", "9", "10.5", None, "100.0"),
    ("ABC.NS_raw.csv", 2, T2, "2024-01-01 00:00:00+05:30", "10", "12", "9", "11.5", None, "120.0"),
    ("ABC.NS_raw.csv", 2, T2, "2024-01-01 00:00:00+05:30", "10", "12", "9", "11.5", None, "120.0"),
    ("ABC.NS_raw.csv", 1, T1, "Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"),
    ("ABC.NS_raw.csv", 1, T1, "NaT", "1", "1", "1", "1", None, "1"),
    ("ABC.NS_raw.csv", 1, T1, "2024-01-02", " 10.25 ", "11", "9", "n/a", None, "5"),
    ("^IDX_raw.csv", 1, T1, "2024-01-02", "1e3", "1100", "900", "1000", "NaN", "0"),
    ("^IDX_raw.csv", 1, T1, "2024-01-03", "1000", "1100", "900", "1000", "999.5", " 7 "),
]


def test_clean_daily_bars_newest_wins_and_values_parse(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = {(r.ticker, str(r.date)): r for r in cl.clean_daily_bars(df).collect()}
    assert set(out) == {("ABC.NS", "2024-01-01"), ("^IDX", "2024-01-03")}
    assert out[("ABC.NS", "2024-01-01")].close == 11.5
    assert out[("^IDX", "2024-01-03")].volume == 7.0
    assert out[("^IDX", "2024-01-03")].adj_close == 999.5


def test_rejects_account_for_every_landed_row(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    kept = cl.clean_daily_bars(df).count()
    rejects = cl.landing_rejects(df)
    reasons = sorted(r.reason for r in rejects.collect())
    assert kept + len(reasons) == len(ROWS)
    assert reasons.count("bad_date") == 2
    assert reasons.count("superseded") == 2
    assert reasons.count("bad_value") == 2


def test_merge_keep_last_idempotent(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    once = sorted(map(tuple, cl.merge_keep_last(df).collect()))
    twice = sorted(map(tuple, cl.merge_keep_last(df.unionByName(df)).collect()))
    assert once == twice


def test_intraday_keeps_local_wall_time(spark):
    rows = [
        ("XY.NS_5m_raw.csv", 1, T1, "2024-01-01 09:15:00+05:30", "1", "2", "1", "1.5", "10"),
        ("XY.NS_5m_raw.csv", 2, T2, "2024-01-01 09:15:00+05:30", "1", "2", "1", "1.7", "12"),
    ]
    schema = "source_file string, load_id bigint, landed_at timestamp, bar_time string, open string, high string, low string, close string, volume string"
    out = cl.clean_intraday_bars(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1
    assert (out[0].ticker, out[0].interval, out[0].close) == ("XY.NS", "5m", 1.7)
    assert out[0].date == datetime(2024, 1, 1, 9, 15)
