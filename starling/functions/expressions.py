"""Column expressions for the cleaners.

Every function maps Spark ``Column`` to ``Column`` with built-in functions
only, so the work stays inside whole-stage code generation on the executors.
Unreadable values become NULL rather than failing the job (ANSI casts are
wrapped in ``try_cast`` behind a pattern guard).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starling.functions import patterns as P


def qcol(name: str) -> Column:
    """Reference a column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def strip_edges(c: Column) -> Column:
    """Remove white space at both ends (Unicode aware, tabs included)."""
    return F.regexp_replace(c, P.RX_EDGE_SPACE, "")


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def parse_number(text: Column) -> Column:
    """A plain decimal number (sign, fraction, exponent allowed) as double."""
    return F.when(text.rlike(P.RX_NUMBER), F.trim(text).try_cast("double"))


def parse_money(c: Column) -> Column:
    """Keep ASCII digits and dots, read the rest as a number.

    Minus signs and currency symbols are dropped; no exchange conversion.
    Empty results and texts with two or more dots give NULL.
    """
    digits = F.regexp_replace(c.cast("string"), r"[^0-9.]", "")
    return F.when(digits.rlike(P.RX_MONEY_DIGITS), digits.try_cast("double"))


def parse_quantity_text(c: Column) -> Column:
    """The first unsigned number inside a quantity text, as double."""
    found = empty_to_null(F.regexp_extract(c, "(" + P.RX_QUANTITY + ")", 1))
    return found.try_cast("double")


def phone_digits(c: Column) -> Column:
    """Digits of a free-form phone number as bigint; NULL without digits
    or when the number does not fit a bigint."""
    digits = F.regexp_replace(c.cast("string"), "[^0-9]", "")
    return empty_to_null(digits).try_cast("bigint")


def replace_whole_values(c: Column, mapping: dict[str, str]) -> Column:
    """Replace whole cell values found in ``mapping``; others pass through."""
    out = None
    for bad, good in mapping.items():
        out = (F.when(c == F.lit(bad), F.lit(good)) if out is None
               else out.when(c == F.lit(bad), F.lit(good)))
    return c if out is None else out.otherwise(c)


def normalize_bank_name(c: Column) -> Column:
    """Insert a space before a glued-on 'bank' and upper-case the value."""
    return F.upper(F.regexp_replace(c, P.RX_BANK, " $1"))


def discount_fraction(c: Column) -> Column:
    """'10pct', '5 percent', '1%' -> 0.1, 0.05, 0.01; other text -> NULL."""
    text = strip_edges(F.regexp_replace(F.lower(c.cast("string")),
                                        P.RX_PERCENT_UNIT, ""))
    return parse_number(text) / F.lit(100.0)


def arrival_days(c: Column) -> Column:
    """'13days' -> 13, '2.9days' -> 2; anything unreadable -> 0."""
    text = F.replace(c.cast("string"), F.lit("days"), F.lit(""))
    return F.coalesce(parse_number(text).try_cast("bigint"),
                      F.lit(0).cast("bigint"))


def promo_label(c: Column) -> Column:
    """Availed flag to label: 1 -> Availed, 0 -> Not Availed, else
    Not Applicable.  Text feeds that store the flag as '1.0' also match."""
    text = c.cast("string")
    return (F.when(text.isin("1", "1.0"), F.lit("Availed"))
            .when(text.isin("0", "0.0"), F.lit("Not Availed"))
            .otherwise(F.lit("Not Applicable")))


def parse_timestamp(c: Column) -> Column:
    """Text to TIMESTAMP_NTZ.

    Accepted, after trimming white space: ISO ``yyyy-MM-dd`` optionally
    followed by a space or 'T' and ``HH:mm:ss[.fraction]``; then
    ``M/d/yyyy`` (month first).  Impossible dates and other texts give NULL.
    """
    s = strip_edges(c.cast("string"))
    iso = F.when(s.rlike(P.RX_ISO_DATE), s.try_cast("timestamp_ntz"))
    month = F.lpad(F.regexp_extract(s, P.RX_MDY_DATE, 1), 2, "0")
    day = F.lpad(F.regexp_extract(s, P.RX_MDY_DATE, 2), 2, "0")
    year = F.regexp_extract(s, P.RX_MDY_DATE, 3)
    mdy = F.when(s.rlike(P.RX_MDY_DATE),
                 F.concat_ws("-", year, month, day).try_cast("timestamp_ntz"))
    return F.coalesce(iso, mdy)


def split_campaign(c: Column) -> dict[str, Column]:
    """Split packed campaign text into id, name, description and discount.

    Leading digits (a row number) are dropped.  The id is the first
    CAMPAIGN+digits; the discount the first number+percent unit, any case.
    Both are then removed (the unit now matching case) and the rest is
    stripped: the name is the text before the first double quote, the
    description the text between the first and the last double quote.
    """
    t = F.regexp_replace(c.cast("string"), P.RX_LEADING_DIGITS, "")
    campaign_id = empty_to_null(F.regexp_extract(t, "(" + P.RX_CAMPAIGN_ID + ")", 1))
    discount = empty_to_null(F.regexp_extract(t, "(?i)(" + P.RX_PERCENT + ")", 1))
    rest = strip_edges(F.regexp_replace(F.regexp_replace(t, P.RX_CAMPAIGN_ID, ""),
                                        P.RX_PERCENT, ""))
    name = strip_edges(empty_to_null(F.regexp_extract(rest, r'^([^"]+)', 1)))
    description = strip_edges(empty_to_null(F.regexp_extract(rest, r'(?s)"(.+)"', 1)))
    return {
        "campaign_id": campaign_id,
        "campaign_name": name,
        "campaign_description": description,
        "discount": discount,
    }


def money_sum(c: Column) -> Column:
    """Sum of a double measure through decimal, so the total does not depend
    on the order in which partitions are added.  Values too large for it
    count as missing."""
    return F.sum(c.try_cast("decimal(38,10)")).cast("double")
