"""Sales analysis jobs over the cleaned order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.expressions import promo_label
from starling.plans import analytics as A
from starling.plans import star as S
from starling.plans import warehouse as W
from starling.plans.recipes import clean_operations
from starling.session import scratch_root
from starling.sources.store import TableStore
from starling.sources.tables import read_staged


def _clean(spark: SparkSession, source_dir: str, *tables: str) -> dict[str, DataFrame]:
    return S.clean_feeds(spark, source_dir, tables)


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean(spark, source_dir, "order_data", "line_item_data_prices")
    return A.monthly_sales_trend(c["order_data"], c["line_item_data_prices"])


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean(spark, source_dir, "order_data", "line_item_data_prices",
               "transactional_campaign_data")
    return A.campaign_performance(c["order_data"], c["line_item_data_prices"],
                                  c["transactional_campaign_data"],
                                  promo_label(F.col("AVAILED")))


def delivery_delay_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean(spark, source_dir, "order_data", "line_item_data_prices", "order_delays")
    return A.delivery_delay_impact(c["order_data"], c["line_item_data_prices"],
                                   c["order_delays"])


def top_merchants_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean(spark, source_dir, "order_data", "line_item_data_prices",
               "order_with_merchant_data")
    return A.top_merchants_by_revenue(c["order_data"], c["line_item_data_prices"],
                                      c["order_with_merchant_data"])


def _typed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price lines paired with their own product line, typed by the product
    dimension as stored."""
    cleaned = S.clean_feeds(spark, source_dir, ("product_list",))
    dims = S.write_dimensions(TableStore(spark, scratch_root(spark, "analytics")), cleaned, ("dim_product",))
    d = (dims["dim_product"].filter(F.col("PRODUCT_REFERENCE_NUMBER") >= 1)
         .select(F.col("PRODUCT_ID").alias("__pid"), "PRODUCT_TYPE"))
    prices = W.numbered_lines(read_staged(spark, source_dir, "line_item_data_prices"),
                              clean_operations)
    products = W.numbered_lines(read_staged(spark, source_dir, "line_item_data_products"),
                                clean_operations)
    typed = products.join(d, F.col("product_id") == F.col("__pid"), "left")
    return W.paired_lines(prices, typed, ["PRODUCT_TYPE"])


def profitability_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units, unit price and revenue share per product type and
    month, at line grain (price lines paired with their own product line)."""
    orders = S.clean_feed(read_staged(spark, source_dir, "order_data"), "order_data")
    return A.sales_by_product_type_and_month(orders, _typed_lines(spark, source_dir))


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with a linear-trend forecast for the next six months."""
    history = monthly_sales_trend(spark, source_dir).select("month", "revenue")
    return A.forecast_monthly_revenue(history, horizon=6)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each starting month order again later."""
    return A.customer_retention(_clean(spark, source_dir, "order_data")["order_data"])


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, to plan bundles."""
    c = _clean(spark, source_dir, "order_data", "line_item_data_products")
    return A.products_bought_together(c["order_data"], c["line_item_data_products"])


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over the staged tables stating what some jobs return.

_ORDER_REVENUE = """
clean_orders AS (SELECT DISTINCT order_id FROM (SELECT DISTINCT * FROM order_data)),
clean_prices AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'),
                                     '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
              THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS price,
         TRY_CAST(NULLIF(regexp_extract(quantity, '[0-9]+\\.?[0-9]*', 0), '') AS DOUBLE) AS quantity
  FROM (SELECT DISTINCT * FROM line_item_data_prices)),
revenue AS (
  SELECT o.order_id,
         coalesce(sum(CAST(coalesce(p.price, 0.0) * coalesce(p.quantity, 0.0) AS DECIMAL(38,10))),
                  0) AS revenue
  FROM clean_orders o LEFT JOIN clean_prices p ON o.order_id = p.order_id
  GROUP BY o.order_id)
"""

DELAY_IMPACT_SQL = "WITH " + _ORDER_REVENUE + """,
worst AS (SELECT order_id, max(delay_in_days) AS delay
          FROM (SELECT DISTINCT * FROM order_delays) GROUP BY order_id)
SELECT CAST(coalesce(w.delay, 0) AS BIGINT) AS delay_days, count(*) AS orders,
       CAST(sum(r.revenue) AS DOUBLE) AS revenue,
       CAST(sum(r.revenue) AS DOUBLE) / count(*) AS avg_revenue
FROM revenue r LEFT JOIN worst w ON r.order_id = w.order_id
GROUP BY 1
"""

TOP_MERCHANTS_SQL = "WITH " + _ORDER_REVENUE + """,
links AS (SELECT DISTINCT coalesce(merchant_id, 'UNKNOWN') AS MERCHANT_ID, order_id
          FROM order_with_merchant_data
          WHERE coalesce(merchant_id, 'UNKNOWN') <> 'UNKNOWN'),
per AS (SELECT l.MERCHANT_ID, count(*) AS orders, sum(r.revenue) AS rev
        FROM links l JOIN revenue r ON l.order_id = r.order_id GROUP BY l.MERCHANT_ID)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, MERCHANT_ID ASC) AS INTEGER) AS rank,
       MERCHANT_ID, orders, CAST(rev AS DOUBLE) AS revenue
FROM per ORDER BY rev DESC, MERCHANT_ID ASC LIMIT 10
"""

CAMPAIGN_PERFORMANCE_SQL = "WITH " + _ORDER_REVENUE + """,
uses AS (SELECT coalesce(campaign_id, 'UNKNOWN') AS CAMPAIGN_ID,
                CASE WHEN CAST(availed AS VARCHAR) IN ('1', '1.0') THEN 'Availed'
                     WHEN CAST(availed AS VARCHAR) IN ('0', '0.0') THEN 'Not Availed'
                     ELSE 'Not Applicable' END AS ORDER_W_PROMO,
                coalesce(order_id, 'UNKNOWN') AS order_id
         FROM (SELECT DISTINCT transaction_date, campaign_id, order_id, estimated_arrival,
                               availed, source_file FROM transactional_campaign_data)),
per_order AS (SELECT CAMPAIGN_ID, ORDER_W_PROMO, order_id, count(*) AS n
              FROM uses GROUP BY 1, 2, 3)
SELECT p.CAMPAIGN_ID, p.ORDER_W_PROMO, CAST(sum(p.n) AS BIGINT) AS uses, count(*) AS orders,
       CAST(sum(r.revenue) AS DOUBLE) AS revenue
FROM per_order p JOIN revenue r ON p.order_id = r.order_id
GROUP BY 1, 2
"""

PRODUCT_PAIRS_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM line_item_data_products
                 WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM order_data)),
per_product AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY 1, 2)
SELECT product_a, product_b, orders, x.n AS orders_a, y.n AS orders_b,
       orders * (SELECT count(DISTINCT order_id) FROM baskets) / (x.n * y.n) AS lift
FROM pairs JOIN per_product x ON product_a = x.product_id JOIN per_product y ON product_b = y.product_id
"""
