"""Analyses, reference checks and readers on small hand-worked rows."""

from __future__ import annotations

import datetime
import re

from starling.operators.profile import approx_distinct_values
from starling.operators.references import reference_report
from starling.plans import warehouse as W
from starling.plans.analytics import customer_retention
from starling.sources.feeds import read_csv_feed


def test_retention_counts_each_customer_once_a_month(spark):
    rows = [("o1", "a", "2021-11-03"), ("o2", "a", "2021-11-20"), ("o3", "a", "2022-01-05"),
            ("o4", "b", "2021-11-30"), ("o4", "b", "2021-11-30"), ("o5", "c", "2022-01-01"),
            ("o6", "c", "never"), ("o7", None, "2020-01-01"), ("o3", "b", None)]
    got = customer_retention(spark.createDataFrame(
        rows, "order_id string, user_id string, transaction_date string")).collect()
    november, january = datetime.date(2021, 11, 1), datetime.date(2022, 1, 1)
    assert sorted(map(tuple, got)) == [
        (november, 0, 2, 2, 1.0), (november, 2, 2, 2, 1.0), (january, 0, 1, 1, 1.0)]


def test_references_are_counted_by_row_and_by_key(spark):
    child = spark.createDataFrame([("a",), ("a",), ("x",), ("x",), ("A",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    assert tuple(reference_report(child, "k", parent, "id").first()) == (6, 1, 3, 2, 1)
    assert tuple(reference_report(child.limit(0), "k", parent, "id").first()) == (0, 0, 0, 0, 2)


def test_few_distinct_values_are_exact_and_many_are_close(spark):
    df = spark.range(200_000).selectExpr(
        "CAST(NULL AS STRING) AS none", "CAST(id % 100 AS STRING) AS few", "id AS many",
        "IF(id % 2 = 0, '', 'x') AS blank")
    for parts in (1, 7):
        got = {r[1]: r[2] for r in approx_distinct_values(df.repartition(parts), "t").collect()}
        assert (got["none"], got["few"], got["blank"]) == (0.0, 100.0, 2.0)
        assert abs(got["many"] - 200_000) < 10_000
        first = got if parts == 1 else first
        assert got == first


def test_csv_files_with_other_column_orders_are_joined_by_name(spark, tmp_path):
    (tmp_path / "one 50%.csv").write_text("a,b\n1,x\n")
    (tmp_path / "two.csv").write_text("b,a\ny,2\n")
    (tmp_path / "three.csv").write_text("a,b,c\n3,z,9\n")
    got = read_csv_feed(spark, str(tmp_path), source_column="file")
    assert got.columns == ["a", "b", "c", "file"]
    assert sorted(map(tuple, got.collect())) == [
        (1, "x", None, "one 50%.csv"), (2, "y", None, "two.csv"), (3, "z", 9, "three.csv")]


def _small_star(spark):
    fact = spark.createDataFrame(
        [(1, 1, -1, 5, None, 2, "O1", "2d", "2021-02-30", 2.0, 3.0, 0, "Availed"),
         (2, None, 3, -1, 4, None, "O2", None, "3/4/2021", 1.5, 2.0, 1, "Not Availed")],
        "ORDER_REFERENCE_NUMBER long, USER_REFERENCE_NUMBER long, PRODUCT_REFERENCE_NUMBER long, "
        "CAMPAIGN_REFERENCE_NUMBER long, STAFF_REFERENCE_NUMBER long, MERCHANT_REFERENCE_NUMBER long, "
        "ORDER_ID string, ORDER_ESTIMATED_ARRIVAL string, ORDER_TRANSACTION_DATE string, "
        "ORDER_PRICE double, ORDER_QUANTITY double, DELAY_IN_DAYS long, ORDER_W_PROMO string")
    dims = {}
    for name, columns in W.PRESENTED.items():
        ref = W.DIMENSION_KEYS[name][0]
        dims[name] = spark.createDataFrame(
            [(n, *[f"{c} {n}" for c in columns]) for n in (-1, 1, 2, 3, 4, 5)],
            f"{ref} long, " + ", ".join(f"{c} string" for c in columns))
    return fact, dims


def test_presented_sales_keep_every_fact_row(spark):
    fact, dims = _small_star(spark)
    one, two = W.presentation_sales(fact, dims).orderBy("ORDER_REFERENCE_NUMBER").collect()
    assert (one.PRODUCT_NAME, one.CAMPAIGN_NAME, one.STAFF_NAME) == ("PRODUCT_NAME -1", "CAMPAIGN_NAME 5", None)
    assert (one.ORDER_DATE, one.SALES, one.USER_ID) == (None, 6.0, "USER_ID 1")
    assert (two.ORDER_DATE, two.MERCHANT_ID) == (datetime.date(2021, 3, 4), None)


def test_presented_sales_shuffle_whole_fact_rows_once(spark):
    fact, dims = _small_star(spark)
    expected = sorted(map(str, W.presentation_sales(fact, dims).collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # every dimension counts as large
    try:
        sales = W.presentation_sales(fact, dims)
        plan = spark._jvm.PythonSQLUtils.explainString(sales._jdf.queryExecution(), "formatted")
        assert sorted(map(str, sales.collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [step for step in plan.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", step)]
    assert len([step for step in shuffles if "ORDER_ID#" in step]) == 1 < len(shuffles)
