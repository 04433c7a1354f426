"""The model service's circuit breaker, followed through the job log.

The breaker counts failed calls. A success sets the count to 0; so does a pause
after the last failure once the count has reached the limit. It is open while the
count is at the limit and the pause isn't over.

Its state at a moment depends on every job before, but a day of jobs only maps
the count it starts from, 0 to the limit, to the count it ends with. So each day
is summed up by itself, the short table of days is chained, and each day is then
replayed from its known start. No task holds more than one day of jobs.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.sources.tables import materialize

FAILURE_LIMIT = 5
PAUSE_SECONDS = 300
_DAY_MICROS = 86_400_000_000


def breaker_open(jobs: DataFrame, requests: DataFrame, limit: int = FAILURE_LIMIT, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """(request_id, open) for every request: whether the breaker is open at its requested_at.

    Jobs count in order of triggered_at, then id; those without a known outcome are passed over.
    """
    pause = pause_seconds * 1_000_000
    outcome = F.col("ml_api_status")
    calls = jobs.where(outcome.isin("success", "timeout", "failed") & F.col("triggered_at").isNotNull()).select(
        F.unix_micros("triggered_at").alias("at"), F.lit(False).alias("asks"), "id", (outcome != "success").alias("failed")
    )
    asks = requests.select(F.unix_micros("requested_at").alias("at"), F.lit(True).alias("asks"), F.col("request_id").alias("id"), F.lit(False).alias("failed"))
    timeline = materialize(calls.unionByName(asks).withColumn("day", F.floor(F.col("at") / _DAY_MICROS)))

    def summed_up(day: pd.DataFrame) -> pd.DataFrame:
        done = day[~day["asks"]].sort_values(["at", "id"])
        ends, last = list(range(limit + 1)), 0
        for at, failed in zip(done["at"], done["failed"], strict=True):
            # A pause before the day's first job is judged when the days are chained.
            if last and at - last >= pause:
                ends = [0 if count >= limit else count for count in ends]
            ends = [min(count + 1, limit) for count in ends] if failed else [0] * len(ends)
            last = at if failed else last
        first = done["at"].min() if len(done) else 0
        return pd.DataFrame({"day": [day["day"].iloc[0]], "first": [first], "last": [last], "ends": [ends]})

    def chained(days: pd.DataFrame) -> pd.DataFrame:
        count, last, starts = 0, 0, []
        for day, first, day_last, ends in days.sort_values("day")[["day", "first", "last", "ends"]].itertuples(index=False):
            starts.append((day, count, last))
            if count >= limit and first - last >= pause:
                count = 0
            count, last = int(ends[count]), day_last or last
        return pd.DataFrame(starts, columns=["day", "count", "last"])

    def replayed(day: pd.DataFrame) -> pd.DataFrame:
        count, last, found = int(day["count"].iloc[0]), int(day["last"].iloc[0]), []
        for at, asking, key, failed in day.sort_values(["at", "asks", "id"])[["at", "asks", "id", "failed"]].itertuples(index=False):
            over = at - last >= pause
            if asking:
                found.append((key, count >= limit and not over))
                continue
            if count >= limit and over:
                count = 0
            count, last = (min(count + 1, limit), at) if failed else (0, last)
        return pd.DataFrame(found, columns=["request_id", "open"])

    days = timeline.groupBy("day").applyInPandas(summed_up, "day long, first long, last long, ends array<int>")
    starts = days.groupBy().applyInPandas(chained, "day long, count int, last long")
    return timeline.join(starts, "day").groupBy("day").applyInPandas(replayed, "request_id long, open boolean")
