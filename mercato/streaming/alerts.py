"""Alerts for business dates that have no committed load by their deadline.

The manifest streams in by load instant, and the greatest instant so far is the stream's time. One
state holds that time, the first date not judged yet, and which later dates have a load in time. So
it never has more entries than the calendar has open dates. A date is judged once, in the batch that
takes the stream's time past its deadline, even if the stream never holds the date itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: From the start of a business date to its deadline, in UTC: the next day at 03:25.
DUE_AFTER = dt.timedelta(days=1, hours=3, minutes=25)
DAY = 86_400_000_000
ALERT = "business_date date, due_at timestamp"
EPOCH = dt.date(1970, 1, 1)


def missing_loads(manifest: DataFrame, start: dt.date, end: dt.date, due_after: dt.timedelta = DUE_AFTER) -> DataFrame:
    """A stream with a row for each date from start to end that has no load by its deadline.

    manifest: the stream of committed loads, in order of _loaded_at.
    """
    first, last = (start - EPOCH).days, (end - EPOCH).days
    due = due_after // dt.timedelta(microseconds=1)

    def judge(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now, following, in_time = state.get if state.exists else (0, first, [])
        loaded = set(in_time)
        for batch in batches:
            now = max(now, int(batch["at"].max()))
            loaded |= {int(d) for d in batch["day"][batch["at"] <= batch["day"] * DAY + due]}
        missing = []
        while following <= last and following * DAY + due < now:
            if following not in loaded:
                missing.append(following)
            following += 1
        state.update((now, following, sorted(d for d in loaded if following <= d <= last)))
        yield pd.DataFrame({"day": missing}, dtype="int64")

    loads = manifest.select(F.lit(0).alias("calendar"), F.unix_date("_business_date").cast("long").alias("day"), F.unix_micros("_loaded_at").alias("at"))
    judged = loads.groupBy("calendar").applyInPandasWithState(
        judge, "day long", "now long, following long, in_time array<long>", "append", GroupStateTimeout.NoTimeout
    )
    return judged.select(F.date_from_unix_date(F.col("day").cast("int")).alias("business_date"), F.timestamp_micros(F.col("day") * DAY + due).alias("due_at"))


def start_alerts(manifest: DataFrame, start: dt.date, end: dt.date, alerts_path: str, checkpoint: str, due_after: dt.timedelta = DUE_AFTER):
    """Write each batch's alerts to a folder of its own; a repeated batch overwrites itself."""

    def keep(alerts: DataFrame, batch_id: int) -> None:
        alerts.coalesce(1).write.mode("overwrite").parquet(f"{alerts_path}/_batch={batch_id}")

    stream = missing_loads(manifest, start, end, due_after).writeStream.foreachBatch(keep)
    return stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.schema(T.StructType.fromDDL(ALERT)).parquet(alerts_path).select("business_date", "due_at")
