"""Scalar column expressions and the fixed values they rely on."""

from starling.functions.expressions import (
    arrival_days,
    discount_fraction,
    money_sum,
    normalize_bank_name,
    parse_money,
    parse_number,
    parse_quantity_text,
    parse_timestamp,
    phone_digits,
    promo_label,
    qcol,
    replace_whole_values,
    split_campaign,
    strip_edges,
)

__all__ = [
    "arrival_days",
    "discount_fraction",
    "money_sum",
    "normalize_bank_name",
    "parse_money",
    "parse_number",
    "parse_quantity_text",
    "parse_timestamp",
    "phone_digits",
    "promo_label",
    "qcol",
    "replace_whole_values",
    "split_campaign",
    "strip_edges",
]
