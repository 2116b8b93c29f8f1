"""Building the star from staged feeds: clean, dimensions, fact.

The dimensions are written first and read back, so the fact is computed
from exactly the dimension rows that were stored alongside it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.plans import recipes as R
from starling.plans import warehouse as W
from starling.session import in_parallel
from starling.sources.store import TableStore
from starling.sources.tables import FEEDS, read_staged

DW = "dw"
ORDER_TABLES = ("order_data", "line_item_data_prices", "line_item_data_products",
                "order_delays", "transactional_campaign_data", "order_with_merchant_data")
DIMENSIONS = ("dim_user", "dim_product", "dim_campaign", "dim_merchant", "dim_staff")


def department_of(table: str) -> str:
    for department, tables in FEEDS.items():
        if table in tables:
            return department
    raise KeyError(f"{table!r} belongs to no known feed")


def clean_feed(df: DataFrame, table: str) -> DataFrame:
    """Apply the recipe the owning department uses for ``table``."""
    return R.recipe_for(department_of(table), table)(df)


def clean_feeds(spark: SparkSession, source_dir: str,
                tables: tuple[str, ...]) -> dict[str, DataFrame]:
    return {t: clean_feed(read_staged(spark, source_dir, t), t) for t in tables}


def build_dimensions(cleaned: Mapping[str, DataFrame],
                     names: tuple[str, ...] = DIMENSIONS) -> dict[str, DataFrame]:
    """The named dimensions from cleaned feeds (users, cards, catalogue,
    campaign list, merchants, staff).  A ``user_job`` feed is used when
    present."""
    builders = {
        "dim_user": lambda: W.dim_user(W.join_user_profile(
            cleaned["user_data"], cleaned["user_credit_card"], cleaned.get("user_job"))),
        "dim_product": lambda: W.dim_product(cleaned["product_list"]),
        "dim_campaign": lambda: W.dim_campaign(cleaned["campaign_data"]),
        "dim_merchant": lambda: W.dim_merchant(cleaned["merchant_data"]),
        "dim_staff": lambda: W.dim_staff(cleaned["staff_data"]),
    }
    return {name: builders[name]() for name in names}


def write_dimensions(store: TableStore, cleaned: Mapping[str, DataFrame],
                     names: tuple[str, ...] = DIMENSIONS) -> dict[str, DataFrame]:
    """Build the named dimensions, store each in the warehouse namespace and
    return the stored tables."""
    return dict(in_parallel(lambda name: (name, store.write(
        build_dimensions(cleaned, (name,))[name], DW, name)), names))


def dimension_rows(dims: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of stored dimensions (Parquet footers make this cheap)."""
    return {name: df.count() for name, df in dims.items()}


def order_key(df: DataFrame) -> str | None:
    """The column that holds the order id, if there is one."""
    return next((c for c in df.columns if c.lower() == "order_id"), None)


def store_by_order(store: TableStore, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Store order tables by order id and return them read back: the joins on
    it then need no shuffle, however often they run."""
    def write(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, df = item
        key = order_key(df)
        return name, store.write(df.repartition(key), "orders", name, bucket_by=key)

    return dict(in_parallel(write, tables.items()))


def fact_table(store: TableStore, tables: Mapping[str, DataFrame], dims: Mapping[str, DataFrame],
               paired: bool = False) -> DataFrame:
    """The order fact from cleaned order tables.  Their reference numbers are
    looked up, and lines paired, once and kept in ``store``."""
    keyed = W.with_references(tables, dims)
    if paired:
        keyed = W.with_line_pairs(keyed)
    ready = store_by_order(store, keyed)
    orders = ready["order_data"].select(F.col("order_id").alias("ORDER_ID"))
    return W.fact_order(W.joined_orders(ready, paired), orders, W.rows_per_order(ready, paired))


def fact_inputs(cleaned: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Joined fact rows (before defaults), for a single pass."""
    return W.fact_rows(cleaned["order_data"], cleaned["line_item_data_prices"],
                       cleaned["line_item_data_products"], cleaned["order_delays"],
                       cleaned["transactional_campaign_data"],
                       cleaned["order_with_merchant_data"], dims)
