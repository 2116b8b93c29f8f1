"""Sales analyses over the cleaned order tables.

All of them start from per-order aggregates (revenue and units of each
order id), computed with map-side partial aggregation, so a hot order or
customer never lands whole in one task.  Money is summed as
decimal(38,10) and turned into double only at the end, so totals do not
depend on the order in which partitions are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.expressions import parse_timestamp
from starling.functions.patterns import MISSING_TEXT
from starling.session import checkpoint_dir

MONEY = "decimal(38,10)"


def _money(c) -> F.Column:
    """Values too large for the type count as missing."""
    return c.try_cast(MONEY)


def order_revenue(orders: DataFrame, prices: DataFrame,
                  also: dict[str, F.Column] | None = None) -> DataFrame:
    """One row per distinct order id of ``orders``: ``revenue`` (sum of
    price x quantity over its price lines, missing as 0, decimal) and
    ``units`` (sum of quantity, decimal); orders without lines get 0.
    ``also`` names further aggregates of the order's own rows."""
    own = [value.alias(c) for c, value in (also or {}).items()]
    by_id = orders.groupBy(F.col("order_id").alias("__order"))
    ids = by_id.agg(*own) if own else orders.select(F.col("order_id").alias("__order")).distinct()
    price = F.coalesce(F.col("price"), F.lit(0.0))
    quantity = F.coalesce(F.col("quantity"), F.lit(0.0))
    per_order = prices.groupBy("order_id").agg(
        F.sum(_money(price * quantity)).alias("__rev"), F.sum(_money(quantity)).alias("__units"))
    zero = F.lit(0).cast(MONEY)
    return (ids.join(per_order, F.col("__order") == F.col("order_id"), "left")
            .select(F.col("__order").alias("order_id"),
                    F.coalesce("__rev", zero).alias("revenue"),
                    F.coalesce("__units", zero).alias("units"), *(also or {})))


def _order_date() -> F.Column:
    """The earliest readable date among an order id's rows."""
    return F.min(parse_timestamp(F.col("transaction_date")))


def _month_of(column: str) -> F.Column:
    return F.trunc(F.col(column).cast("date"), "month")


def monthly_sales_trend(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Orders, units and revenue per calendar month of the order date (the
    earliest readable date among an order id's rows; NULL month if none)."""
    rev = order_revenue(orders, prices, {"__ts": _order_date()})
    return (rev.groupBy(_month_of("__ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("units").cast("double").alias("units"),
                 F.sum("revenue").cast("double").alias("revenue")))


def campaign_performance(orders: DataFrame, prices: DataFrame,
                         campaign_uses: DataFrame, promo: F.Column) -> DataFrame:
    """Per campaign id and promo label: uses, distinct orders, and the
    revenue of those orders.  Uses of unknown order ids are ignored."""
    rev = order_revenue(orders, prices)
    uses = campaign_uses.select("CAMPAIGN_ID", promo.alias("ORDER_W_PROMO"),
                                F.col("ORDER_ID").alias("order_id"))
    per_order = (uses.groupBy("CAMPAIGN_ID", "ORDER_W_PROMO", "order_id")
                 .agg(F.count(F.lit(1)).alias("__uses")))
    known = per_order.join(rev, "order_id")
    return (known.groupBy("CAMPAIGN_ID", "ORDER_W_PROMO")
            .agg(F.sum("__uses").cast("bigint").alias("uses"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum("revenue").cast("double").alias("revenue")))


def delivery_delay_impact(orders: DataFrame, prices: DataFrame, delays: DataFrame) -> DataFrame:
    """Orders and revenue by the order's largest delay (0 without one)."""
    rev = order_revenue(orders, prices)
    worst = delays.groupBy(F.col("order_id").alias("__d_order")).agg(
        F.max("delay_in_days").alias("__delay"))
    joined = rev.join(worst, F.col("order_id") == F.col("__d_order"), "left")
    delay = F.coalesce(F.col("__delay"), F.lit(0)).cast("bigint").alias("delay_days")
    out = (joined.groupBy(delay)
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("__rev")))
    return out.select("delay_days", "orders", F.col("__rev").cast("double").alias("revenue"),
                      (F.col("__rev").cast("double") / F.col("orders")).alias("avg_revenue"))


def top_merchants_by_revenue(orders: DataFrame, prices: DataFrame, bridge: DataFrame,
                             top: int = 10) -> DataFrame:
    """The ``top`` merchants by revenue of their linked orders (an order
    linked to two merchants counts for both); ties by MERCHANT_ID."""
    rev = order_revenue(orders, prices)
    links = (bridge.filter(F.col("MERCHANT_ID") != F.lit(MISSING_TEXT))
             .select("MERCHANT_ID", F.col("ORDER_ID").alias("order_id")).distinct())
    per_merchant = (links.join(rev, "order_id").groupBy("MERCHANT_ID")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("__rev")))
    order = [F.col("__rev").desc(), F.col("MERCHANT_ID").asc()]
    best = per_merchant.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "MERCHANT_ID", "orders", F.col("__rev").cast("double").alias("revenue"))


def sales_by_product_type_and_month(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Profitability view per product type and month of the order date.

    ``lines`` are price lines paired with their own product line and typed
    (``PRODUCT_TYPE``).  Reports orders, units, revenue, average unit price
    and each type's share of the month's revenue.  The feeds carry no cost,
    so margin cannot be derived; revenue share and unit price are the
    measures available.
    """
    dated = orders.groupBy(F.col("order_id").alias("__o")).agg(
        F.min(parse_timestamp(F.col("transaction_date"))).alias("__ts"))
    price = F.coalesce(F.col("price"), F.lit(0.0))
    quantity = F.coalesce(F.col("quantity"), F.lit(0.0))
    joined = dated.join(lines, F.col("__o") == F.col("__l_order"))
    month = F.trunc(F.col("__ts").cast("date"), "month").alias("month")
    per = (joined.groupBy(month, F.coalesce("PRODUCT_TYPE", F.lit("No Product"))
                          .alias("PRODUCT_TYPE"))
           .agg(F.count_distinct("__o").alias("orders"),
                F.sum(_money(quantity)).alias("__units"),
                F.sum(_money(price * quantity)).alias("__rev")))
    month_total = Window.partitionBy("month")
    return per.select(
        "month", "PRODUCT_TYPE", "orders",
        F.col("__units").cast("double").alias("units"),
        F.col("__rev").cast("double").alias("revenue"),
        F.when(F.col("__units") > 0, F.col("__rev").cast("double") / F.col("__units").cast("double"))
        .alias("avg_unit_price"),
        F.when(F.sum("__rev").over(month_total) > 0,
               F.col("__rev").cast("double") / F.sum("__rev").over(month_total).cast("double"))
        .alias("revenue_share"))


def forecast_monthly_revenue(history: DataFrame, horizon: int = 6) -> DataFrame:
    """Extend monthly revenue with a least-squares linear trend.

    ``history`` has (month, revenue).  The fit is computed from five sums
    in one aggregation (closed-form ordinary least squares on the month
    index), so it costs one pass over the already small monthly history.
    Returns the actual months (kind 'actual', with the fitted value) and
    ``horizon`` future months (kind 'forecast').
    """
    h = history.filter(F.col("month").isNotNull()).select(
        "month", F.col("revenue").cast("double").alias("y"),
        (F.year("month") * 12 + F.month("month")).cast("double").alias("x"))
    fit = h.agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                F.sum(F.col("x") * F.col("x")).alias("sxx"),
                F.sum(F.col("x") * F.col("y")).alias("sxy"), F.max("month").alias("last"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    coef = fit.select("last", F.coalesce(slope, F.lit(0.0)).alias("b"),
                      (F.col("sy") / F.col("n")).alias("ybar"),
                      (F.col("sx") / F.col("n")).alias("xbar"))
    coef = coef.select("last", "b", (F.col("ybar") - F.col("b") * F.col("xbar")).alias("a"))
    actual = h.crossJoin(coef).select(
        "month", F.lit("actual").alias("kind"), F.col("y").alias("revenue"),
        (F.col("a") + F.col("b") * F.col("x")).alias("fitted"))
    steps = F.sequence(F.lit(1), F.lit(horizon))
    future = coef.select("a", "b", "last", F.explode(steps).alias("k")).select(
        F.add_months("last", F.col("k")).alias("month"), F.lit("forecast").alias("kind"),
        F.lit(None).cast("double").alias("revenue"),
        (F.col("a") + F.col("b") * ((F.year(F.add_months("last", F.col("k"))) * 12
                                      + F.month(F.add_months("last", F.col("k"))))
                                     .cast("double"))).alias("fitted"))
    return actual.unionByName(future)


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order and the months since in
    which they ordered.  Order ids without a readable date and rows without a
    user id are ignored."""
    dated = orders.select("user_id", _order_date().over(Window.partitionBy("order_id")).alias("__ts"))
    active = (dated.select("user_id", _month_of("__ts").alias("month"))
              .where("user_id IS NOT NULL AND month IS NOT NULL").distinct())
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = ((F.year("month") - F.year("cohort_month")) * 12
             + F.month("month") - F.month("cohort_month")).cast("int")
    counted = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"))
    # Every customer is active in the first month, so its count is the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return counted.select("cohort_month", "months_since", size.alias("cohort_size"), "customers",
                          (F.col("customers") / size).alias("retention"))


def products_bought_together(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the number of orders
    and how much more often than by chance they meet (lift)."""
    checkpoint_dir(orders.sparkSession)
    baskets = (products.where("product_id IS NOT NULL").select("order_id", "product_id").distinct()
               .join(orders.select("order_id"), "order_id", "left_semi").checkpoint())
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (a.join(b, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    return (pairs.join(per_product.toDF("product_a", "orders_a"), "product_a")
            .join(per_product.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") * F.lit(total) / (F.col("orders_a") * F.col("orders_b")))
                    .alias("lift")))
