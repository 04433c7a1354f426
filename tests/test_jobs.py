"""Whole daily job: features written, one run-log row per ticker, failures logged, reruns idempotent."""

import os
import tempfile
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from marketweave.plans.jobs import run_daily_job

LANDED = (
    "source_file string, load_id bigint, landed_at timestamp, bar_time string, open string, high string, "
    "low string, close string, adj_close string, volume string"
)


def test_daily_job_logs_every_ticker_and_reruns_cleanly(spark):
    landed_at = datetime(2024, 6, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(80):
        d = (date(2024, 1, 1) + timedelta(days=i)).isoformat()
        px = 100 + (i % 9) - (i % 4)
        rows.append(("GOOD.NS_raw.csv", 1, landed_at, d, str(px), str(px + 2), str(px - 2), str(px + 1), None, "1000"))
    # Made-up file whose every close is junk text: the ticker has no valid bars.
    rows += [("BAD.NS_raw.csv", 1, landed_at, (date(2024, 1, 1) + timedelta(days=i)).isoformat(), "1", "1", "1", "n/a", None, "1") for i in range(5)]
    landed = spark.createDataFrame(rows, LANDED)
    fx = spark.createDataFrame([(date(2024, 1, 1), 83.0)], "rate_date date, close double")
    out = tempfile.mkdtemp(prefix="mw-job-")
    as_of = datetime(2024, 6, 2, tzinfo=timezone.utc)
    run = run_daily_job(landed, fx, out, as_of)
    assert run.features.count() == 80 - 49
    log = {r.ticker: r for r in run.run_log.collect()}
    assert log["GOOD.NS"].ok and log["GOOD.NS"].rows == 31
    assert not log["BAD.NS"].ok and log["BAD.NS"].rows == 0
    again = run_daily_job(landed, fx, out, as_of)
    assert again.run_log.count() == 2
    # A later run of the same day logs its own rows.
    later = run_daily_job(landed, fx, out, as_of + timedelta(hours=3))
    assert later.run_log.count() == 4
    assert os.path.isdir(os.path.join(out, "features"))
    assert later.features.where(F.col("ticker") == "GOOD.NS").count() == 31
