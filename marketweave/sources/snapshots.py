"""Tables kept as files per calendar period, with a snapshot that lists the live ones.

A load writes the periods that it changes into a folder of its own and then adds one
small snapshot file, which names the folder that each period's rows are in. Readers
take the newest snapshot. So the switch is one rename: a load that breaks off before
it leaves the former table readable and as it was, and files of other periods are
never touched. Of two loads that start from the same snapshot, the second one fails
instead of undoing the first.

    {path}/data/load=<id>/period=2024-05-01/*.parquet
    {path}/snapshots/000000007.json

`period` is a partition column, so filters on dates read only the periods they need;
inside the files rows are sorted by date, so that row groups can be skipped too.
Snapshots also keep what each load reported. Folders of older snapshots stay, for
readers that still use them.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIODS = ("day", "month", "year")


class SnapshotTable:
    """A table of rows with a `date`, one folder per period of `day`, `month` or `year`."""

    def __init__(self, spark: SparkSession, path: str, period: str = "month"):
        if period not in PERIODS:
            raise ValueError(f"period must be one of {', '.join(PERIODS)}")
        self.spark, self.path, self.period = spark, path, period

    def _files(self):
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "snapshots"))
        return folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def snapshot(self) -> dict | None:
        """The newest snapshot: number, schema, parts (period: folder, rows, first and last date) and report."""
        folder, fs = self._files()
        if not fs.exists(folder):
            return None
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        numbers = [n for n in names if n[:-5].isdigit() and n.endswith(".json")]
        if not numbers:
            return None
        text = self.spark.read.text(os.path.join(self.path, "snapshots", max(numbers)), wholetext=True)
        return json.loads(text.first()[0])

    def exists(self) -> bool:
        return self.snapshot() is not None

    def period_of(self, day):
        return F.trunc(day, self.period) if self.period != "day" else day

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """The table's rows, optionally of an inclusive date range. It must exist."""
        snapshot = self.snapshot()
        if snapshot is None:
            raise FileNotFoundError(f"no snapshot in {self.path}")
        return self._read(snapshot, start, end)

    def _read(self, snapshot: dict, start: date | None = None, end: date | None = None) -> DataFrame:
        schema = T.StructType.fromJson(snapshot["schema"])
        paths = [os.path.join(self.path, part["folder"]) for part in snapshot["parts"].values()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        full = T.StructType([*schema.fields, T.StructField("period", T.DateType())])
        rows = self.spark.read.schema(full).option("basePath", os.path.join(self.path, "data")).parquet(*paths)
        if start is not None:
            day = F.lit(start).cast("date")
            rows = rows.where((F.col("period") >= self.period_of(day)) & (F.col("date") >= day))
        if end is not None:
            day = F.lit(end).cast("date")
            rows = rows.where((F.col("period") <= day) & (F.col("date") <= day))
        return rows.select(*schema.names)

    def read_periods(self, snapshot: dict | None, periods: Iterable[date]) -> DataFrame | None:
        """A snapshot's rows of the given periods; None if it holds none of them."""
        if snapshot is None:
            return None
        wanted = {str(p) for p in periods} & set(snapshot["parts"])
        return self._read(snapshot | {"parts": {p: snapshot["parts"][p] for p in wanted}}) if wanted else None

    def last_date(self) -> date | None:
        """The greatest date in the table, known without reading rows."""
        snapshot = self.snapshot()
        last = [part["last_date"] for part in (snapshot or {"parts": {}})["parts"].values()]
        return date.fromisoformat(max(last)) if last else None

    def replace_periods(self, rows: DataFrame, periods: Iterable[date], report: dict | None = None, based_on: dict | None = None) -> dict:
        """Make `rows` the whole content of the given periods and return the new snapshot.

        Every row needs a date in one of them; a period without rows is dropped. `based_on`
        is the snapshot that the rows were worked out from, by default the newest.
        """
        before = based_on or self.snapshot()
        parts = dict(before["parts"]) if before else {}
        for p in periods:
            parts.pop(str(p), None)
        load = f"data/load={uuid.uuid4().hex[:12]}"
        target = os.path.join(self.path, load)
        dated = rows.withColumn("period", self.period_of(F.col("date")))
        order = [c for c in ("period", "date", "ticker") if c in dated.columns]
        dated.hint("rebalance", F.col("period")).sortWithinPartitions(*order).write.partitionBy("period").parquet(target)
        written = self.spark.read.schema(dated.schema).parquet(target)
        held = written.groupBy("period").agg(F.count("*").alias("rows"), F.min("date").alias("first"), F.max("date").alias("last"))
        for p in held.collect():  # one row per period
            parts[str(p.period)] = {
                "folder": f"{load}/period={p.period}",
                "rows": p["rows"],
                "first_date": str(p["first"]),
                "last_date": str(p["last"]),
            }
        snapshot = {
            "number": before["number"] + 1 if before else 1,
            "schema": rows.schema.jsonValue(),
            "parts": dict(sorted(parts.items())),
            "report": report or {},
        }
        self._publish(snapshot)
        return snapshot

    def replace_all(self, rows: DataFrame, report: dict | None = None) -> dict:
        """Make `rows` the whole content of the table and return the new snapshot."""
        before = self.snapshot()
        return self.replace_periods(rows, [], report, (before or {"number": 0}) | {"parts": {}})

    def _publish(self, snapshot: dict) -> None:
        folder, fs = self._files()
        jvm = self.spark.sparkContext._jvm
        draft = jvm.org.apache.hadoop.fs.Path(folder, f".draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        try:
            out.write(json.dumps(snapshot).encode())
        finally:
            out.close()
        final = jvm.org.apache.hadoop.fs.Path(folder, f"{snapshot['number']:09d}.json")
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(folder.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        no_overwrite = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        # Fails if another load has published this number meanwhile.
        files.rename(files.makeQualified(draft), files.makeQualified(final), no_overwrite)

    def reports(self, schema: str) -> DataFrame:
        """What each load reported, oldest first, with the given fields."""
        files = os.path.join(self.path, "snapshots")
        return self.spark.read.schema(f"number long, report struct<{schema}>").json(files).select("report.*").orderBy("number")
