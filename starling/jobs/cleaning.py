"""Cleaning jobs: single transforms and whole recipes over staged tables.

Recipe jobs store their result as ``<table>_cleaned`` in a cleaned namespace
(the raw table is never touched) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.expressions import promo_label as promo_expr
from starling.operators import transforms as T
from starling.plans import recipes as R
from starling.session import scratch_root
from starling.sources.store import TableStore
from starling.sources.tables import read_staged

CLEANED = "cleaned"


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, scratch_root(spark, purpose))


def _clean_and_store(spark: SparkSession, source_dir: str, table: str, recipe) -> DataFrame:
    cleaned = recipe(read_staged(spark, source_dir, table))
    return _store(spark, "clean").write(cleaned, CLEANED, f"{table}_cleaned")


# ---------------------------------------------------------------- recipes

def clean_order_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "order_data", R.clean_operations)


def clean_line_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "line_item_data_prices", R.clean_operations)


def clean_line_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "line_item_data_products", R.clean_operations)


def clean_order_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "order_delays", R.clean_operations)


def clean_product_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "product_list", R.clean_product_list)


def clean_user_credit_card(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "user_credit_card", R.clean_user_credit_card)


def clean_user_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "user_data", R.clean_user_data)


def clean_user_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "user_job", R.clean_user_job)


def clean_merchant_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "merchant_data", R.clean_merchant_data)


def clean_staff_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "staff_data", R.clean_staff_data)


def clean_order_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "order_with_merchant_data", R.clean_order_merchant)


def clean_campaign_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "campaign_data", R.clean_campaign_data)


def clean_campaign_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "transactional_campaign_data",
                            R.clean_campaign_transactions)


# ---------------------------------------------------------------- headers and rows

def upper_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.upper_headers(read_staged(spark, source_dir, "user_data"))


def drop_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.drop_index(read_staged(spark, source_dir, "order_data"))


# Columns dropped by the drop_columns job: two present, one absent, and one
# that differs from a present column only by case.
DROP_LIST = ["street", "contact_number", "no_such_column", "NAME"]


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.drop_columns(read_staged(spark, source_dir, "staff_data"), DROP_LIST)


MERCHANT_ATTRIBUTES = ["merchant_id", "name", "street", "city", "state", "country",
                       "contact_number", "creation_date"]


def select_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.select_rename(read_staged(spark, source_dir, "merchant_data"),
                           MERCHANT_ATTRIBUTES, "MERCHANT",
                           renames={"merchant_id": "MERCHANT_ID"})


def fill_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.fill_missing(read_staged(spark, source_dir, "user_credit_card"))


def dedup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.dedup_rows(read_staged(spark, source_dir, "order_data"))


# ---------------------------------------------------------------- values

def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.parse_dates(read_staged(spark, source_dir, "user_data"))


def parse_transaction_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.parse_transaction_date(read_staged(spark, source_dir, "transactional_campaign_data"))


def clean_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.clean_phone(read_staged(spark, source_dir, "merchant_data")).select(
        "merchant_id", "contact_number")


def fix_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.fix_country(read_staged(spark, source_dir, "staff_data")).select(
        "staff_id", "country")


def fix_product_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.fix_product_type(read_staged(spark, source_dir, "product_list")).select(
        "product_id", "product_type")


def parse_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.parse_campaign(read_staged(spark, source_dir, "campaign_data"))


def parse_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    split = T.parse_campaign(read_staged(spark, source_dir, "campaign_data"))
    return T.parse_discount(split).select("campaign_id", "discount")


def parse_arrival_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.parse_arrival_days(read_staged(spark, source_dir, "order_data"))


def normalize_bank(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.normalize_bank(read_staged(spark, source_dir, "user_credit_card")).select(
        "user_id", "issuing_bank")


CURRENCY_TABLES = ("order_data", "line_item_data_prices", "line_item_data_products",
                   "order_delays", "order_with_merchant_data", "transactional_campaign_data")


def detect_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency flags for every text column of the operations-style feeds."""
    out = None
    for table in CURRENCY_TABLES:
        flags = T.detect_currency(T.trim_headers(read_staged(spark, source_dir, table)))
        part = flags.select(F.lit(table).alias("table_name"), "column_name", "has_currency")
        out = part if out is None else out.unionByName(part)
    return out


def parse_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.parse_currency(read_staged(spark, source_dir, "line_item_data_prices")).select(
        "order_id", "price")


def parse_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.parse_quantity(read_staged(spark, source_dir, "line_item_data_prices")).select(
        "order_id", "quantity")


def promo_label(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_staged(spark, source_dir, "transactional_campaign_data")
    return df.select("order_id", "campaign_id", "availed",
                     promo_expr(F.col("availed")).alias("ORDER_W_PROMO"))


def default_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_staged(spark, source_dir, "line_item_data_prices")
    df = T.parse_quantity(T.parse_currency(df))
    return df.select("order_id", F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
                     F.coalesce(F.col("quantity"), F.lit(0.0)).alias("quantity"))


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over the staged tables (registered as views under their
# names) stating what some of the jobs above return; used by the tests.

DISTINCT_ORDER_ROWS_SQL = "SELECT DISTINCT * FROM order_data"

ORDERS_WITHOUT_INDEX_SQL = """
SELECT order_id, user_id, estimated_arrival, transaction_date, source_file FROM order_data
"""

CLEANED_ORDERS_SQL = """
SELECT order_id, user_id, estimated_arrival, transaction_date, source_file
FROM (SELECT DISTINCT * FROM order_data)
"""

CLEANED_PRODUCT_LINES_SQL = """
SELECT order_id, product_id, source_file FROM (SELECT DISTINCT * FROM line_item_data_products)
"""

CLEANED_DELAYS_SQL = """
SELECT order_id, delay_in_days, source_file FROM (SELECT DISTINCT * FROM order_delays)
"""

CLEANED_ORDER_MERCHANT_SQL = """
SELECT coalesce(order_id, 'UNKNOWN') AS ORDER_ID, coalesce(merchant_id, 'UNKNOWN') AS MERCHANT_ID,
       coalesce(staff_id, 'UNKNOWN') AS STAFF_ID, coalesce(source_file, 'UNKNOWN') AS SOURCE_FILE
FROM (SELECT DISTINCT order_id, merchant_id, staff_id, source_file FROM order_with_merchant_data)
"""

CLEANED_PRODUCT_LIST_SQL = """
SELECT coalesce(product_id, 'UNKNOWN') AS PRODUCT_ID, coalesce(product_name, 'UNKNOWN') AS PRODUCT_NAME,
       coalesce(CASE WHEN product_type = 'toolss' THEN 'tools' ELSE product_type END, 'UNKNOWN')
           AS PRODUCT_TYPE,
       coalesce(source_file, 'UNKNOWN') AS SOURCE_FILE
FROM (SELECT DISTINCT product_id, product_name, product_type, source_file FROM product_list)
"""

UPPER_USER_HEADERS_SQL = """
SELECT user_id AS USER_ID, creation_date AS CREATION_DATE, name AS NAME, street AS STREET,
       state AS STATE, city AS CITY, country AS COUNTRY, birthdate AS BIRTHDATE, gender AS GENDER,
       device_address AS DEVICE_ADDRESS, user_type AS USER_TYPE, source_file AS SOURCE_FILE
FROM user_data
"""

STAFF_WITHOUT_DROPPED_SQL = """
SELECT row_index, staff_id, name, job_level, state, city, country, creation_date, source_file
FROM staff_data
"""

CARDS_FILLED_SQL = """
SELECT coalesce(user_id, 'UNKNOWN') AS user_id, coalesce(name, 'UNKNOWN') AS name,
       credit_card_number, coalesce(issuing_bank, 'UNKNOWN') AS issuing_bank,
       coalesce(source_file, 'UNKNOWN') AS source_file
FROM user_credit_card
"""

MERCHANT_PHONE_DIGITS_SQL = """
SELECT merchant_id,
       TRY_CAST(NULLIF(regexp_replace(contact_number, '[^0-9]', '', 'g'), '') AS BIGINT)
           AS contact_number
FROM merchant_data
"""

STAFF_COUNTRY_FIXED_SQL = """
SELECT staff_id,
       CASE country
           WHEN 'RÃ©union' THEN 'Réunion'
           WHEN 'Ã' || chr(133) || 'land Islands' THEN 'Åland Islands'
           WHEN 'Saint BarthÃ©lemy' THEN 'Saint Barthélemy'
           WHEN 'CuraÃ§ao' THEN 'Curaçao'
           WHEN 'CÃ´te d''Ivoire' THEN 'Côte d''Ivoire'
           WHEN 'Viet Nam' THEN 'Vietnam'
           ELSE country END AS country
FROM staff_data
"""

PRODUCT_TYPE_FIXED_SQL = """
SELECT product_id, CASE WHEN product_type = 'toolss' THEN 'tools' ELSE product_type END
    AS product_type
FROM product_list
"""

LINE_QUANTITY_SQL = """
SELECT order_id,
       TRY_CAST(NULLIF(regexp_extract(quantity, '[0-9]+\\.?[0-9]*', 0), '') AS DOUBLE) AS quantity
FROM line_item_data_prices
"""

LINE_PRICE_SQL = """
SELECT order_id,
       CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'),
                                   '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
            THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS price
FROM line_item_data_prices
"""

LINE_MEASURES_DEFAULTED_SQL = """
SELECT order_id,
       coalesce(CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'),
                                            '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                     THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END, 0.0)
           AS price,
       coalesce(TRY_CAST(NULLIF(regexp_extract(quantity, '[0-9]+\\.?[0-9]*', 0), '') AS DOUBLE),
                0.0) AS quantity
FROM line_item_data_prices
"""

PROMO_LABELS_SQL = """
SELECT order_id, campaign_id, availed,
       CASE WHEN CAST(availed AS VARCHAR) IN ('1', '1.0') THEN 'Availed'
            WHEN CAST(availed AS VARCHAR) IN ('0', '0.0') THEN 'Not Availed'
            ELSE 'Not Applicable' END AS ORDER_W_PROMO
FROM transactional_campaign_data
"""

CLEANED_PRICE_LINES_SQL = """
SELECT order_id, price,
       TRY_CAST(NULLIF(regexp_extract(quantity, '[0-9]+\\.?[0-9]*', 0), '') AS DOUBLE) AS quantity,
       source_file
FROM (SELECT DISTINCT row_index, order_id,
             CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'),
                                         '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                  THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS price,
             quantity, source_file
      FROM line_item_data_prices)
"""
