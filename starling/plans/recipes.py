"""Cleaning recipes: ordered chains of transforms, chosen by table name.

Step order matters (deduplication before dropping the index keeps lines
that genuinely repeat; filling before parsing turns 'UNKNOWN' back into
NULL), so each recipe is written out as the chain it applies.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starling.operators import transforms as T

Recipe = Callable[[DataFrame], DataFrame]


def clean_operations(df: DataFrame, partitioned: bool = False,
                     money: Sequence[str] | None = None) -> DataFrame:
    """Operations feeds: money detection and conversion, whole-table
    deduplication, quantity parsing, index removal.  No fill, no date
    parsing, names keep their case.  ``partitioned`` says that the rows are
    partitioned by order id already, ``money`` which columns hold money if that is
    known."""
    df = T.trim_headers(df)
    df = T.parse_currency(df, money)
    df = T.dedup_rows(df if partitioned else T.by_order(df))
    df = T.parse_quantity(df)
    return T.drop_index(df)


def clean_product_list(df: DataFrame) -> DataFrame:
    return (df.transform(T.drop_index).transform(T.dedup_rows)
            .transform(T.fix_product_type).transform(T.fill_missing)
            .transform(T.upper_headers))


def clean_user_credit_card(df: DataFrame) -> DataFrame:
    return (df.transform(T.drop_index).transform(T.dedup_rows)
            .transform(T.fill_missing).transform(T.normalize_bank)
            .transform(T.upper_headers))


def clean_user_data(df: DataFrame) -> DataFrame:
    return (df.transform(T.drop_index).transform(T.dedup_rows)
            .transform(T.fill_missing).transform(T.parse_dates)
            .transform(T.upper_headers))


def clean_user_job(df: DataFrame) -> DataFrame:
    return (df.transform(T.drop_index).transform(T.dedup_rows)
            .transform(T.fill_missing).transform(T.upper_headers))


def clean_merchant_data(df: DataFrame) -> DataFrame:
    return (df.transform(T.drop_index).transform(T.dedup_rows)
            .transform(T.fill_missing).transform(T.clean_phone)
            .transform(T.parse_dates).transform(T.upper_headers))


def clean_staff_data(df: DataFrame) -> DataFrame:
    return (df.transform(T.drop_index).transform(T.dedup_rows)
            .transform(T.fill_missing).transform(T.clean_phone)
            .transform(T.parse_dates).transform(T.fix_country)
            .transform(T.upper_headers))


def clean_order_merchant(df: DataFrame) -> DataFrame:
    return (df.transform(T.drop_index).transform(T.by_order).transform(T.dedup_rows)
            .transform(T.fill_missing).transform(T.upper_headers))


def clean_campaign_data(df: DataFrame) -> DataFrame:
    return (df.transform(T.parse_campaign).transform(T.drop_index)
            .transform(T.dedup_rows).transform(T.fill_missing)
            .transform(T.parse_discount).transform(T.upper_headers))


def clean_campaign_transactions(df: DataFrame) -> DataFrame:
    return (df.transform(T.drop_index).transform(T.by_order).transform(T.dedup_rows)
            .transform(T.fill_missing).transform(T.parse_transaction_date)
            .transform(T.parse_arrival_days).transform(T.upper_headers))


def clean_default(df: DataFrame) -> DataFrame:
    """Any table outside operations that no named recipe claims."""
    return (df.transform(T.drop_index).transform(T.dedup_rows)
            .transform(T.parse_dates).transform(T.fill_missing)
            .transform(T.upper_headers))


DEPARTMENTS = ("operations", "business", "customer", "enterprise", "marketing")


def base_name(table: str) -> str:
    """A fragment's family name: digits removed, underscores collapsed and
    trimmed ('transactional_campaign_data_2' -> 'transactional_campaign_data')."""
    return re.sub(r"_+", "_", re.sub(r"[0-9]", "", table)).strip("_")


def recipe_for(department: str, table: str) -> Recipe:
    """The recipe a department applies to a staging table."""
    family = base_name(table)
    if department == "operations":
        return clean_operations
    if department == "business":
        named = {"product_list": clean_product_list}
    elif department == "customer":
        named = {"user_credit_card": clean_user_credit_card,
                 "user_data": clean_user_data, "user_job": clean_user_job}
    elif department == "enterprise":
        if "order_with_merchant" in table.lower():
            return clean_order_merchant
        named = {"merchant_data": clean_merchant_data, "staff_data": clean_staff_data}
    elif department == "marketing":
        named = {"campaign_data": clean_campaign_data,
                 "transactional_campaign_data": clean_campaign_transactions}
    else:
        raise ValueError(f"unknown department {department!r}; expected one of {DEPARTMENTS}")
    return named.get(table) or named.get(family) or clean_default
