"""Warehouse jobs: joins, dimensions, the order fact and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.keys import number_rows
from starling.plans import star as S
from starling.plans.recipes import clean_operations
from starling.plans import warehouse as W
from starling.session import scratch_root
from starling.sources.store import TableStore
from starling.sources.tables import read_staged

DIMENSION_TABLES = ("user_data", "user_credit_card", "product_list", "campaign_data",
                    "merchant_data", "staff_data")


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch_root(spark, "warehouse"))


def _dimensions(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    """Build, store and read back the dimensions."""
    cleaned = S.clean_feeds(spark, source_dir, DIMENSION_TABLES)
    return S.write_dimensions(_store(spark), cleaned, tuple(names or S.DIMENSIONS))


def _one_dimension(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return _dimensions(spark, source_dir, [name])[name]


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return _one_dimension(spark, source_dir, "dim_user")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _one_dimension(spark, source_dir, "dim_product")


def dim_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    return _one_dimension(spark, source_dir, "dim_campaign")


def dim_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    return _one_dimension(spark, source_dir, "dim_merchant")


def dim_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    return _one_dimension(spark, source_dir, "dim_staff")


def unknown_member(spark: SparkSession, source_dir: str) -> DataFrame:
    dims = _dimensions(spark, source_dir, ["dim_product", "dim_campaign"])
    return W.unknown_members(dims)


def check_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.check_keys(_dimensions(spark, source_dir))


def join_user_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = S.clean_feeds(spark, source_dir, ("user_data", "user_credit_card"))
    return W.join_user_profile(cleaned["user_data"], cleaned["user_credit_card"])


def join_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    c = S.clean_feeds(spark, source_dir, ("order_data", "line_item_data_prices",
                                          "line_item_data_products"))
    return W.join_order_lines(c["order_data"], c["line_item_data_prices"],
                              c["line_item_data_products"])


def join_order_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    c = S.clean_feeds(spark, source_dir, ("order_data", "order_delays",
                                          "transactional_campaign_data",
                                          "order_with_merchant_data"))
    return W.join_order_attributes(c["order_data"], c["order_delays"],
                                   c["transactional_campaign_data"],
                                   c["order_with_merchant_data"])


def _fact(spark: SparkSession, source_dir: str, dims: dict[str, DataFrame], paired: bool) -> DataFrame:
    """The order fact from the staged feeds.  With ``paired``, lines carry their
    number within the order and meet by it."""
    cleaned = S.clean_feeds(spark, source_dir, S.ORDER_TABLES)
    if paired:
        for table in ("line_item_data_prices", "line_item_data_products"):
            cleaned[table] = W.numbered_lines(read_staged(spark, source_dir, table), clean_operations)
    return S.fact_table(_store(spark), cleaned, dims, paired)


def lookup_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.lookup_dimension_keys(S.fact_inputs(
        S.clean_feeds(spark, source_dir, S.ORDER_TABLES), _dimensions(spark, source_dir)))


def fact_order(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark)
    fact = _fact(spark, source_dir, _dimensions(spark, source_dir), paired=False)
    return store.write(fact, S.DW, "fact_order")


def fact_order_line_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact(spark, source_dir, _dimensions(spark, source_dir), paired=True)


def presentation_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat sales table for dashboards, from the stored star."""
    store = _store(spark)
    dims = _dimensions(spark, source_dir)
    fact = store.write(_fact(spark, source_dir, dims, paired=True), S.DW, "fact_order")
    return store.write(W.presentation_sales(fact, dims), S.DW, "presentation_sales")


def default_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product lines as staged, each with its product reference number, -1
    when the product is unknown."""
    dims = _dimensions(spark, source_dir, ["dim_product"])
    lines = read_staged(spark, source_dir, "line_item_data_products").select(
        "order_id", "product_id")
    d = (dims["dim_product"].filter(F.col("PRODUCT_REFERENCE_NUMBER") >= 1)
         .select(F.col("PRODUCT_ID").alias("__pid"), "PRODUCT_REFERENCE_NUMBER"))
    return (lines.join(d, F.col("product_id") == F.col("__pid"), "left")
            .select("order_id", "product_id",
                    F.coalesce(F.col("PRODUCT_REFERENCE_NUMBER"), F.lit(-1)).cast("bigint")
                    .alias("PRODUCT_REFERENCE_NUMBER")))


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders numbered 1..N by order_id, ties by the other columns."""
    orders = S.clean_feed(read_staged(spark, source_dir, "order_data"), "order_data")
    return number_rows(orders, ["order_id"], "reference_number")


def revenue_by_product_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per product type, each product line paired with its
    own price line; orders without lines count under 'No Product'."""
    dims = _dimensions(spark, source_dir, ["dim_product"])
    orders = S.clean_feed(read_staged(spark, source_dir, "order_data"), "order_data")
    prices = W.numbered_lines(read_staged(spark, source_dir, "line_item_data_prices"),
                              clean_operations)
    products = W.numbered_lines(read_staged(spark, source_dir, "line_item_data_products"),
                                clean_operations)
    return W.revenue_by_type(orders, prices, products, dims["dim_product"])


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over the staged tables stating what some jobs return.

_CLEAN_ORDERS = """
clean_orders AS (SELECT order_id, user_id, estimated_arrival, transaction_date, source_file
                 FROM (SELECT DISTINCT * FROM order_data)),
clean_prices AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'),
                                     '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
              THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS price,
         TRY_CAST(NULLIF(regexp_extract(quantity, '[0-9]+\\.?[0-9]*', 0), '') AS DOUBLE) AS quantity,
         source_file
  FROM (SELECT DISTINCT * FROM line_item_data_prices)),
clean_products AS (SELECT order_id, product_id, source_file
                   FROM (SELECT DISTINCT * FROM line_item_data_products))
"""

ORDER_LINES_CROSSED_SQL = "WITH " + _CLEAN_ORDERS + """
SELECT o.order_id, o.user_id, p.price, p.quantity, q.product_id
FROM clean_orders o
LEFT JOIN clean_prices p ON o.order_id = p.order_id
LEFT JOIN clean_products q ON o.order_id = q.order_id
"""

NUMBERED_ORDERS_SQL = "WITH " + _CLEAN_ORDERS + """
SELECT row_number() OVER (ORDER BY order_id ASC NULLS LAST, user_id ASC NULLS LAST,
                          estimated_arrival ASC NULLS LAST, transaction_date ASC NULLS LAST,
                          source_file ASC NULLS LAST) AS reference_number,
       order_id, user_id, estimated_arrival, transaction_date, source_file
FROM clean_orders
"""

PRODUCT_DIMENSION_SQL = """
WITH clean AS (
  SELECT coalesce(product_id, 'UNKNOWN') AS PRODUCT_ID,
         coalesce(product_name, 'UNKNOWN') AS PRODUCT_NAME,
         coalesce(CASE WHEN product_type = 'toolss' THEN 'tools' ELSE product_type END,
                  'UNKNOWN') AS PRODUCT_TYPE
  FROM (SELECT DISTINCT product_id, product_name, product_type, source_file FROM product_list))
SELECT row_number() OVER (ORDER BY PRODUCT_ID ASC NULLS LAST, PRODUCT_NAME ASC NULLS LAST,
                          PRODUCT_TYPE ASC NULLS LAST) AS PRODUCT_REFERENCE_NUMBER,
       PRODUCT_ID, PRODUCT_NAME, PRODUCT_TYPE
FROM clean
UNION ALL
SELECT -1, 'PRODUCT00000', 'No Product', 'No Product'
"""

PRODUCT_KEYS_DEFAULTED_SQL = """
WITH dim AS (
  SELECT row_number() OVER (ORDER BY PRODUCT_ID ASC NULLS LAST, PRODUCT_NAME ASC NULLS LAST,
                            PRODUCT_TYPE ASC NULLS LAST) AS ref, PRODUCT_ID
  FROM (SELECT coalesce(product_id, 'UNKNOWN') AS PRODUCT_ID,
               coalesce(product_name, 'UNKNOWN') AS PRODUCT_NAME,
               coalesce(CASE WHEN product_type = 'toolss' THEN 'tools' ELSE product_type END,
                        'UNKNOWN') AS PRODUCT_TYPE
        FROM (SELECT DISTINCT product_id, product_name, product_type, source_file
              FROM product_list)))
SELECT l.order_id, l.product_id, coalesce(d.ref, -1) AS PRODUCT_REFERENCE_NUMBER
FROM line_item_data_products l LEFT JOIN dim d ON l.product_id = d.PRODUCT_ID
"""

ORDER_ATTRIBUTES_SQL = """
WITH clean_orders AS (SELECT order_id, user_id FROM (SELECT DISTINCT * FROM order_data)),
delays AS (SELECT order_id, delay_in_days FROM (SELECT DISTINCT * FROM order_delays)),
uses AS (SELECT coalesce(order_id, 'UNKNOWN') AS ORDER_ID,
                coalesce(campaign_id, 'UNKNOWN') AS CAMPAIGN_ID, availed AS AVAILED
         FROM (SELECT DISTINCT transaction_date, campaign_id, order_id, estimated_arrival,
                               availed, source_file FROM transactional_campaign_data)),
bridge AS (SELECT coalesce(order_id, 'UNKNOWN') AS ORDER_ID,
                  coalesce(merchant_id, 'UNKNOWN') AS MERCHANT_ID,
                  coalesce(staff_id, 'UNKNOWN') AS STAFF_ID
           FROM (SELECT DISTINCT order_id, merchant_id, staff_id, source_file
                 FROM order_with_merchant_data))
SELECT o.order_id, o.user_id, d.delay_in_days, c.CAMPAIGN_ID, c.AVAILED, b.MERCHANT_ID,
       b.STAFF_ID
FROM clean_orders o
LEFT JOIN delays d ON o.order_id = d.order_id
LEFT JOIN uses c ON o.order_id = c.ORDER_ID
LEFT JOIN bridge b ON o.order_id = b.ORDER_ID
"""
