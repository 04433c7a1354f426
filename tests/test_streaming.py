"""Streams over several micro-batches agree with the batch jobs, survive replays and restarts."""

import os
import tempfile
from datetime import datetime, timedelta

from marketweave.operators.clean import clean_intraday_bars
from marketweave.operators.indicators import intraday_features
from marketweave.streaming.intraday_merge import LANDED_INTRADAY_SCHEMA, run_intraday_merge
from marketweave.streaming.live_ticks import TICK_SCHEMA, run_live_ticks
from marketweave.streaming.tick_bars import tick_bars


def _write_batches(spark, rows_by_file, schema, folder):
    for i, rows in enumerate(rows_by_file):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return os.path.join(folder, "part*")


def test_intraday_stream_equals_batch_with_late_correction(spark):
    t0 = datetime(2024, 11, 4, 9, 15)
    landed = datetime(2024, 11, 4, 22)
    bars = []
    for k in range(40):
        ts = (t0 + timedelta(minutes=5 * k)).strftime("%Y-%m-%d %H:%M:%S") + "+05:30"
        px = 100 + (k % 7) - (k % 3)
        bars.append(("ZZ.NS_5m_raw.csv", 1, landed, ts, str(px), str(px + 1), str(px - 1), str(px + 0.5), "10"))
    # A later landing corrects bar 5 after features for it were already computed.
    fix = list(bars[5])
    fix[1], fix[2], fix[7] = 2, landed + timedelta(days=1), "150.0"
    batches = [bars[:20], bars[20:], [tuple(fix)]]
    folder = tempfile.mkdtemp(prefix="mw-stream-")
    src = _write_batches(spark, batches, LANDED_INTRADAY_SCHEMA, folder)
    out_dir = os.path.join(folder, "out")
    streamed = run_intraday_merge(spark, src, out_dir)
    whole = spark.read.schema(LANDED_INTRADAY_SCHEMA).parquet(src)
    batch = intraday_features(clean_intraday_bars(whole))
    cols = ["ticker", "interval", "date", "close", "return", "sma_5", "sma_20", "rsi_14", "volatility"]
    a = sorted(map(tuple, streamed.select(*cols).collect()))
    b = sorted(map(tuple, batch.select(*cols).collect()))
    assert a == b and len(a) == 40 - 20
    # A restart over the same checkpoint finds nothing new and leaves the same rows.
    again = sorted(map(tuple, run_intraday_merge(spark, src, out_dir).select(*cols).collect()))
    assert again == a


def test_a_correction_can_end_a_series(spark):
    t0, landed = datetime(2024, 11, 4, 9, 15), datetime(2024, 11, 4, 22)
    rows = [
        (f"{t}_5m_raw.csv", 1, landed, f"{t0 + timedelta(minutes=5 * k):%Y-%m-%d %H:%M:%S}", *[str(100 + k % 4)] * 4, "10")
        for t in ("LONG", "SHORT")
        for k in range(24)
    ]
    # A later landing voids most bars of one series, so that it is too short for features.
    void = [(f, 2, landed + timedelta(days=1), at, "n/a", *rest) for f, _, _, at, _, *rest in rows if f.startswith("SHORT")][:20]
    folder = tempfile.mkdtemp(prefix="mw-stream-")
    out_dir = os.path.join(folder, "out")
    src = _write_batches(spark, [rows], LANDED_INTRADAY_SCHEMA, folder)
    assert {r.ticker for r in run_intraday_merge(spark, src, out_dir).collect()} == {"LONG", "SHORT"}
    # The stream is started again with new input.
    spark.createDataFrame(void, LANDED_INTRADAY_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "part1"))
    streamed = run_intraday_merge(spark, src, out_dir)
    batch = intraday_features(clean_intraday_bars(spark.read.schema(LANDED_INTRADAY_SCHEMA).parquet(src)))
    assert {r.ticker for r in streamed.collect()} == {"LONG"}
    assert streamed.count() == batch.count()


def test_a_series_spread_over_files_is_stored_in_one(spark):
    landed = datetime(2024, 11, 4, 22)
    rows = [("ZZ_5m_raw.csv", 1, landed, f"{landed + timedelta(minutes=5 * k):%Y-%m-%d %H:%M:%S}", *["100"] * 4, "10") for k in range(8)]
    folder = tempfile.mkdtemp(prefix="mw-stream-")
    src = _write_batches(spark, [rows[k::4] for k in range(4)], LANDED_INTRADAY_SCHEMA, folder)
    with_small_tasks = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1000"}
    before = {k: spark.conf.get(k) for k in with_small_tasks}
    try:
        for k, v in with_small_tasks.items():
            spark.conf.set(k, v)
        run_intraday_merge(spark, src, os.path.join(folder, "out"), max_files_per_trigger=None)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    stored = spark.read.parquet(os.path.join(folder, "out", "raw"))
    assert (stored.count(), len(stored.inputFiles())) == (8, 1)


def test_tick_bars_are_shuffled_once(spark):
    plan = tick_bars(spark.createDataFrame([], TICK_SCHEMA).repartition(2).localCheckpoint())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_live_ticks_redelivery_late_and_restart(spark):
    t0 = datetime(2024, 12, 17, 4)
    ticks = [(i, "AA", t0 + timedelta(seconds=i), 10.0 + i, t0 + timedelta(seconds=i)) for i in range(1, 6)]
    late = (99, "AA", t0 + timedelta(seconds=3, milliseconds=500), 50.0, t0 + timedelta(hours=1))
    repeat = ticks[4]
    none_price = (7, "BB", t0, None, t0)
    folder = tempfile.mkdtemp(prefix="mw-ticks-")
    src = _write_batches(spark, [ticks[:3], ticks[3:] + [late], [repeat, none_price]], TICK_SCHEMA, folder)
    out_dir = os.path.join(folder, "out")
    rows = run_live_ticks(spark, src, out_dir, buffer_size=4).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.last_price, r.prev_price, r.buffered) == (15.0, 14.0, 4)
    assert abs(r.change_pct - 100 / 14) < 1e-9
    assert [tuple(x) for x in run_live_ticks(spark, src, out_dir, buffer_size=4).collect()] == [tuple(r)]


def test_live_ticks_state_does_not_grow_with_batches(spark):
    t0 = datetime(2024, 12, 17, 4)
    files = [[(i * 10 + k, "AA", t0 + timedelta(seconds=i * 10 + k), 1.0 * k, t0) for k in range(5)] for i in range(6)]
    folder = tempfile.mkdtemp(prefix="mw-ticks-")
    out_dir = os.path.join(folder, "out")
    assert run_live_ticks(spark, _write_batches(spark, files, TICK_SCHEMA, folder), out_dir, buffer_size=4).first().buffered == 4
    stored = spark.read.parquet(os.path.join(out_dir, "buffers"))
    # What the last two batches left, with four ticks each.
    assert (stored.count(), stored.select("batch_id").distinct().count()) == (8, 2)


def _feature_rows(spark, tickers, days, start):
    from datetime import date as _date

    rows = []
    for t_i, t in enumerate(tickers):
        for d in range(days):
            px = 100.0 + t_i + (d % 5)
            rows.append((t, _date(2024, 1, 1) + timedelta(days=start + d), px, px + 1, px - 1, px, None, 1000.0, None, False,
                         0.001 * (d % 3), px, px, 40.0 + d % 20, 0.5, 0.01))
    schema = ("ticker string, date date, open double, high double, low double, close double, adj_close double, volume double, "
              "fx_rate double, converted boolean, daily_return double, sma_20 double, sma_50 double, rsi_14 double, macd double, volatility double")
    return spark.createDataFrame(rows, schema), schema


def test_live_ticks_counts_distinct_ticks_across_buckets(spark):
    t0 = datetime(2024, 12, 17, 4)
    ticks = [(i, "CC", t0 + timedelta(seconds=i), 1.0 * i, t0) for i in range(1, 8)]
    folder = tempfile.mkdtemp(prefix="mw-ticks-")
    # The same ticks arrive twice, in two files.
    src = _write_batches(spark, [ticks, ticks[::-1]], TICK_SCHEMA, folder)
    r = run_live_ticks(spark, src, os.path.join(folder, "out"), buffer_size=100, buckets=3).collect()[0]
    assert (r.last_price, r.prev_price, r.buffered) == (7.0, 6.0, 7)
