"""Helpers shared by the text operators: stored intermediates and Column idioms."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.sources import tables

# Words are runs of anything but the six ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"
# Folders that this thread has stored copies in.
_made = threading.local()


def stored(df: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """Write df to the shared working folder and return the stored copy.

    The copy has a known size, so later joins pick broadcast or shuffle by
    fact, and a lost executor rereads it instead of repeating the work.
    """
    spark = df.sparkSession
    path = tables.new_run_dir(spark, label)
    df.write.option("compression", compression).parquet(path)
    _made.paths = [*getattr(_made, "paths", []), path]
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], label: str) -> DataFrame:
    """stored(make()), after which the copies that make() stored on its way are removed."""
    before = list(getattr(_made, "paths", []))
    result = stored(make(), label)
    *passing, own = _made.paths[len(before) :]
    for path in passing:
        tables.remove_run_dir(result.sparkSession, path)
    _made.paths = [*before, own]
    return result


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The white-space separated words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
