"""Cleaner transforms on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starling.functions import expressions as X
from starling.operators import transforms as T
from starling.operators.profile import profile_table


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {kind}")


def col_values(df, name="c"):
    return [r[0] for r in df.select(name).collect()]


def test_parse_timestamp_formats(spark):
    df = one_column(spark, ["2021-03-04 05:06:07", "3/4/2021", "2021-02-30", "UNKNOWN",
                            " 2021-03-04 ", "2021-03-04T05:06:07.5", None, "13/1/2021"])
    got = col_values(df.select(X.parse_timestamp(F.col("c")).alias("c")))
    assert got == [dt.datetime(2021, 3, 4, 5, 6, 7), dt.datetime(2021, 3, 4), None, None,
                   dt.datetime(2021, 3, 4), dt.datetime(2021, 3, 4, 5, 6, 7, 500000), None, None]


def test_phone_digits(spark):
    df = one_column(spark, ["(555) 010-0199", "001-555-0100x12", "UNKNOWN", None,
                            "12345678901234567890123"])
    got = col_values(df.select(X.phone_digits(F.col("c")).alias("c")))
    assert got == [5550100199, 1555010012, None, None, None]


def test_country_fix_exact_values_only(spark):
    # Mis-decoded names as they arrive in the feeds (made up for the test).
    df = one_column(spark, ["CuraÃ§ao", "Viet Nam", "viet nam", " Viet Nam", "Curaçao",
                            "Ã\u0085land Islands", None])
    got = col_values(T.fix_country(df.withColumnRenamed("c", "country")), "country")
    assert got == ["Curaçao", "Vietnam", "viet nam", " Viet Nam", "Curaçao", "Åland Islands",
                   None]


def test_product_type_fix(spark):
    df = one_column(spark, ["toolss", "power toolss", "Tools", "toolss ", None])
    got = col_values(T.fix_product_type(df.withColumnRenamed("c", "product_type")),
                     "product_type")
    assert got == ["tools", "power toolss", "Tools", "toolss ", None]


def test_discount_fraction(spark):
    df = one_column(spark, ["1%", "10PCT", "10%%", "5 percent", "0.2", "UNKNOWN", None])
    got = col_values(df.select(X.discount_fraction(F.col("c")).alias("c")))
    assert got == [0.01, 0.1, 0.1, 0.05, 0.002, None, None]


def test_arrival_days(spark):
    df = one_column(spark, ["13days", "5 days", "2.9days", "1day", "5d", "5Days", None])
    got = col_values(df.select(X.arrival_days(F.col("c")).alias("c")))
    assert got == [13, 5, 2, 0, 0, 0, 0]


def test_bank_names(spark):
    df = one_column(spark, ["Northbank", "North Bank", "bankone", "Embankment Trust",
                            "ORCHARDBANK", None])
    got = col_values(df.select(X.normalize_bank_name(F.col("c")).alias("c")))
    assert got == ["NORTH BANK", "NORTH BANK", "BANKONE", "EM BANKMENT TRUST", "ORCHARD BANK",
                   None]


def test_money_and_quantity(spark):
    money = one_column(spark, ["$1,234.50", "-₱20", "€1.234,56", "€12,50", "12.50", "$", "N/A",
                               None])
    assert col_values(money.select(X.parse_money(F.col("c")).alias("c"))) == [
        1234.5, 20.0, 1.23456, 1250.0, 12.5, None, None, None]
    qty = one_column(spark, ["6pieces", "3 px", "x2.5kg", "-3", "1,200", "12.", "none", "-"])
    assert col_values(qty.select(X.parse_quantity_text(F.col("c")).alias("c"))) == [
        6.0, 3.0, 2.5, 3.0, 1.0, 12.0, None, None]


def test_promo_label(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "c bigint")
    assert col_values(df.select(X.promo_label(F.col("c")).alias("c"))) == [
        "Availed", "Not Availed", "Not Applicable", "Not Applicable"]


def test_campaign_split(spark):
    # Packed campaign lines (made up for the test); \t separates the parts.
    rows = ['0\tCAMPAIGN101\tspring sale\t"Fresh picks"\t10pct',
            '1\tCAMPAIGN102\tflash\t"A "big" day"\t5%%',
            '2\tCAMPAIGN103\tplain\t15PCT',
            '3\tCAMPAIGN104\thalf\t"Save 50%"\t2percent',
            '4\tCAMPAIGN105\ttiny\t"x"\t2.5%']
    out = T.parse_campaign(one_column(spark, rows)).collect()
    assert [tuple(r) for r in out] == [
        ("CAMPAIGN101", "spring sale", "Fresh picks", "10pct"),
        ("CAMPAIGN102", "flash", 'A "big" day', "5%"),
        ("CAMPAIGN103", "plain\t15PCT", None, "15PCT"),
        ("CAMPAIGN104", "half", "Save", "50%"),
        ("CAMPAIGN105", "tiny", "x", "5%"),
    ]


def test_fill_keeps_other_types(spark):
    df = spark.createDataFrame([("a", None), (None, 3), ("", None)], "s string, n bigint")
    assert [tuple(r) for r in T.fill_missing(df).collect()] == [
        ("a", None), ("UNKNOWN", 3), ("", None)]


def test_dedup_treats_null_as_equal_and_is_partition_independent(spark):
    rows = [(1, None), (1, None), (1, 2)] * 3
    df = spark.createDataFrame(rows, "a int, b int")
    for parts in (1, 3, 7):
        assert sorted(map(tuple, T.dedup_rows(df.repartition(parts)).collect()),
                      key=repr) == [(1, 2), (1, None)]


def test_headers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` a` int, `b\t` int, `row_index` int")
    assert T.trim_headers(df).columns == ["a", "b", "row_index"]
    assert T.drop_index(T.trim_headers(df)).columns == ["a", "b"]
    assert T.upper_headers(T.trim_headers(df)).columns == ["A", "B", "ROW_INDEX"]
    assert T.drop_columns(df, ["row_index", "nope", "A"]).columns == [" a", "b\t"]


def test_profile_small_table(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    rows = {(r["column_name"], r["metric"]): r["value"]
            for r in profile_table(df, "t").collect()}
    assert rows[("b", "missing_values")] == "2"
    assert rows[("a", "unique_values")] == "1"
    assert rows[("b", "unique_values")] == "1"
    assert rows[(None, "duplicate_rows")] == "1"
    assert rows[(None, "row_count")] == "3"
    assert ("a", "missing_values") not in rows
