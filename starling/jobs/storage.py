"""Storage jobs: reading a typed feed file, staging and scanning tables,
replacing and write-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.session import scratch_root
from starling.sources.feeds import read_parquet_feed as read_parquet
from starling.sources.store import TableStore
from starling.sources.tables import read_staged


def read_parquet_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merchant feed file, values and types as stored."""
    return read_parquet(spark, f"{source_dir.rstrip('/')}/merchant_data.parquet")


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the product lines, then scan the stored staging table in full."""
    store = TableStore(spark, scratch_root(spark, "scan"))
    store.write(read_staged(spark, source_dir, "line_item_data_products"),
                "operations_staging", "line_item_data_products")
    return store.read("operations_staging", "line_item_data_products")


def write_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the delays as staging.order_delays twice; the second write
    replaces the first."""
    store = TableStore(spark, scratch_root(spark, "replace"))
    delays = read_staged(spark, source_dir, "order_delays")
    store.write(delays, "staging", "order_delays")
    return store.write(delays, "staging", "order_delays")


def write_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write short delays to a new name, then try all delays under the same
    name: the second write leaves the stored table unchanged."""
    store = TableStore(spark, scratch_root(spark, "ignore"))
    delays = read_staged(spark, source_dir, "order_delays")
    store.write_if_absent(delays.filter(F.col("delay_in_days") < 5), "staging", "short_delays")
    return store.write_if_absent(delays, "staging", "short_delays")
