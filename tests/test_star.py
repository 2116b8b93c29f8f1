"""The order fact on a small hand-worked star, and numbering properties."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from starling.operators.keys import number_rows, number_within
from starling.plans import star as S
from starling.plans import warehouse as W
from starling.sources.store import TableStore


def _dims(spark):
    return {
        "dim_user": spark.createDataFrame([(1, "U1"), (2, "U2")],
                                          "USER_REFERENCE_NUMBER bigint, USER_ID string"),
        "dim_product": spark.createDataFrame(
            [(1, "P1"), (2, "P2"), (-1, "PRODUCT00000")],
            "PRODUCT_REFERENCE_NUMBER bigint, PRODUCT_ID string"),
        "dim_campaign": spark.createDataFrame(
            [(1, "C1"), (-1, "CAMPAIGN00000")],
            "CAMPAIGN_REFERENCE_NUMBER bigint, CAMPAIGN_ID string"),
        "dim_staff": spark.createDataFrame([(1, "S1")],
                                           "STAFF_REFERENCE_NUMBER bigint, STAFF_ID string"),
        "dim_merchant": spark.createDataFrame(
            [(1, "M1")], "MERCHANT_REFERENCE_NUMBER bigint, MERCHANT_ID string"),
    }


def _inputs(spark):
    orders = spark.createDataFrame(
        [("O1", "U1", "3days", "2021-01-01", "f"), ("O2", "U2", "1day", "2021-01-02", "f"),
         ("O3", "U9", None, None, "f")],
        "order_id string, user_id string, estimated_arrival string, transaction_date string, "
        "source_file string")
    prices = spark.createDataFrame([("O1", 10.0, 1.0), ("O1", 20.0, 2.0), ("O2", 5.0, 3.0)],
                                   "order_id string, price double, quantity double")
    products = spark.createDataFrame([("O1", "P1"), ("O1", "P2"), ("O2", "P9")],
                                     "order_id string, product_id string")
    delays = spark.createDataFrame([("O1", 2)], "order_id string, delay_in_days bigint")
    uses = spark.createDataFrame([("O1", "C1", 1), ("O2", "C9", 0)],
                                 "ORDER_ID string, CAMPAIGN_ID string, AVAILED bigint")
    bridge = spark.createDataFrame([("O1", "M1", "S1")],
                                   "ORDER_ID string, MERCHANT_ID string, STAFF_ID string")
    return orders, prices, products, delays, uses, bridge


def test_fact_on_small_star(spark):
    orders, prices, products, delays, uses, bridge = _inputs(spark)
    joined = W.fact_rows(orders, prices, products, delays, uses, bridge, _dims(spark))
    fact = W.fact_order(joined)
    got = [(r.ORDER_REFERENCE_NUMBER, r.USER_REFERENCE_NUMBER, r.PRODUCT_REFERENCE_NUMBER,
            r.CAMPAIGN_REFERENCE_NUMBER, r.STAFF_REFERENCE_NUMBER, r.MERCHANT_REFERENCE_NUMBER,
            r.ORDER_ID, r.ORDER_PRICE, r.ORDER_QUANTITY, r.DELAY_IN_DAYS, r.ORDER_W_PROMO)
           for r in fact.orderBy("ORDER_REFERENCE_NUMBER").collect()]
    assert got == [
        (1, 1, 1, 1, 1, 1, "O1", 10.0, 1.0, 2, "Availed"),
        (2, 1, 1, 1, 1, 1, "O1", 20.0, 2.0, 2, "Availed"),
        (3, 1, 2, 1, 1, 1, "O1", 10.0, 1.0, 2, "Availed"),
        (4, 1, 2, 1, 1, 1, "O1", 20.0, 2.0, 2, "Availed"),
        (5, 2, -1, -1, None, None, "O2", 5.0, 3.0, 0, "Not Availed"),
        (6, None, -1, -1, None, None, "O3", 0.0, 0.0, 0, "Not Applicable"),
    ]
    total = fact.agg(F.sum(F.col("ORDER_PRICE") * F.col("ORDER_QUANTITY"))).first()[0]
    assert total == 115.0


def test_paired_lines_do_not_inflate(spark):
    orders, prices, products, delays, uses, bridge = _inputs(spark)
    prices = prices.withColumn("__line", F.row_number().over(
        Window.partitionBy("order_id").orderBy("price")))
    products = products.withColumn("__line", F.row_number().over(
        Window.partitionBy("order_id").orderBy("product_id")))
    joined = W.fact_rows(orders, prices, products, delays, uses, bridge, _dims(spark),
                         paired=True)
    fact = W.fact_order(joined)
    total = fact.agg(F.sum(F.col("ORDER_PRICE") * F.col("ORDER_QUANTITY"))).first()[0]
    assert fact.count() == 4 and total == 65.0


def test_numbering_is_dense_and_partition_independent(spark):
    # One key holds most rows, as a hot customer would.
    rows = [("hot", i % 7) for i in range(500)] + [(f"k{i:03d}", i) for i in range(200)] + \
        [(None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    results = []
    for parts in (1, 5, 13):
        numbered = number_rows(df.repartition(parts), ["k"], "n")
        got = numbered.orderBy("n").collect()
        assert [r.n for r in got] == list(range(1, len(rows) + 1))
        results.append([(r.k, r.v) for r in got])
    assert results[0] == results[1] == results[2]
    assert results[0][-1][0] is None and results[0][0] == ("hot", 0)


def test_numbering_within_groups(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 5), ("a", 2)], "g string, v int")
    got = sorted(tuple(r) for r in number_within(df, "g", ["v"], "n").collect())
    assert got == [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 5, 1)]


def test_fact_joins_need_no_shuffle_with_large_dimensions(spark, tmp_path):
    names = ("order_data", "line_item_data_prices", "line_item_data_products", "order_delays",
             "transactional_campaign_data", "order_with_merchant_data")
    tables, before = dict(zip(names, _inputs(spark))), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    expected = sorted(map(str, W.fact_order(W.fact_rows(*tables.values(), _dims(spark))).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # every dimension counts as large
    try:
        fact = S.fact_table(TableStore(spark, str(tmp_path)), tables, _dims(spark))
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, fact.collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    # The only shuffles are those that numbering needs: by range, and to count ranges.
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not [line for line in shuffles if "__range" not in line]


def test_lines_are_paired_once_for_the_fact(spark, tmp_path):
    names = ("order_data", "line_item_data_prices", "line_item_data_products", "order_delays",
             "transactional_campaign_data", "order_with_merchant_data")
    tables, before = dict(zip(names, _inputs(spark))), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for name in names[1:3]:
        tables[name] = tables[name].withColumn("__line", F.row_number().over(
            Window.partitionBy("order_id").orderBy(tables[name].columns[1])))
    expected = sorted(map(str, W.fact_order(W.fact_rows(*tables.values(), _dims(spark), paired=True)).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # every table counts as large
    try:
        fact = S.fact_table(TableStore(spark, str(tmp_path)), tables, _dims(spark), paired=True)
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, fact.collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not [line for line in shuffles if "__range" not in line]


def test_rows_per_order_are_those_of_the_joins(spark):
    names = ("order_data", "line_item_data_prices", "line_item_data_products", "order_delays",
             "transactional_campaign_data", "order_with_merchant_data")
    tables = dict(zip(names, _inputs(spark)))
    without_id = tables["order_data"].filter("order_id = 'O3'").withColumn("order_id", F.lit(None).cast("string"))
    tables["order_data"] = tables["order_data"].union(tables["order_data"].limit(1)).union(without_id).union(without_id)
    tables["order_delays"] = tables["order_delays"].union(tables["order_delays"])
    for name in names[1:3]:
        tables[name] = tables[name].withColumn("__line", F.row_number().over(
            Window.partitionBy("order_id").orderBy(tables[name].columns[1])))
    keyed = W.with_references(tables, _dims(spark))
    for paired in (False, True):
        expected = W.joined_orders(keyed, paired).groupBy("ORDER_ID").count()
        assert sorted(map(str, W.rows_per_order(keyed, paired).collect())) == sorted(map(str, expected.collect()))
