"""Keep the revenue report current while shop loads commit as a stream.

The manifest is read as a stream of files. Each micro-batch appends its commits to a
committed-manifest table (keyed by batch id, so a replay overwrites itself) and then
rebuilds Silver, Quarantine and fact partitions of exactly the business dates it
touched, reading the landed tables through the commits seen so far. A reload of an old
date therefore revises that date's partitions. The report is the live view over the fact
and the product dimension, so readers always see the latest revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mercato.contracts import SHOP_LOADS
from mercato.plans import jobs
from mercato.plans.warehouse import Warehouse
from mercato.sources.shop import Shop


def refresh_batch(shop: Shop, wh: Warehouse, commits_path: str, batch: DataFrame, batch_id: int) -> None:
    """Record one batch of commits, then rebuild the dates it touched."""
    batch.select("_business_date", "_loaded_at", "row_counts").write.mode("overwrite").parquet(
        f"{commits_path}/_batch={batch_id}"
    )
    spark = batch.sparkSession
    committed = spark.read.schema(SHOP_LOADS).parquet(commits_path).select("_business_date", "_loaded_at", "row_counts")
    touched = sorted(r[0] for r in batch.select("_business_date").distinct().collect())
    jobs.rebuild_dates(shop.with_tables(shop_loads=committed), wh, touched)


def start_report_maintenance(shop: Shop, manifest_stream: DataFrame, wh: Warehouse, commits_path: str, checkpoint: str):
    """Build the dimensions once, then follow the manifest stream (drains available files)."""
    jobs.build_dimensions(shop, wh)
    return (
        manifest_stream.writeStream.foreachBatch(lambda b, i: refresh_batch(shop, wh, commits_path, b, i))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_report(wh: Warehouse, start=None, end=None) -> DataFrame:
    """The report as readers see it now."""
    return jobs.report(wh, start, end)
