"""Reading staged tables kept as one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The department feeds, by the department that owns them.
FEEDS = {
    "operations": ("order_data", "line_item_data_prices", "line_item_data_products",
                   "order_delays"),
    "business": ("product_list",),
    "customer": ("user_data", "user_credit_card"),
    "enterprise": ("merchant_data", "staff_data", "order_with_merchant_data"),
    "marketing": ("campaign_data", "transactional_campaign_data"),
}
ALL_FEEDS = tuple(t for tables in FEEDS.values() for t in tables)


def read_staged(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A staged table stored at ``<source_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")
