"""Star schema: five dimensions and the order fact.

Dimensions are full rebuilds numbered 1..N by their natural key (ties by
the remaining columns), product and campaign carry a -1 placeholder row.
The fact joins each order row, left outer, to its price lines, product
lines, delays, campaign uses and merchant/staff bridge rows (all on the
order id, so these joins share one hash partitioning and shuffle each
input once), and swaps natural keys for reference numbers.

Plan shape: every dimension lookup is attached to the *small* side that
carries its natural key (users to order rows, products to product lines,
campaigns to campaign uses, merchants and staff to bridge rows) before the
order-id joins multiply rows.  Left outer joins associate this way, so the
result equals looking keys up on the finished fact, but the multiplied
rows are never shuffled again.  The small sides are then stored by
order id, and numbering counts the fact's rows from theirs, so the joins that
multiply rows run once.  Dimensions are stored and read back first, so
Spark knows their size in bytes: it broadcasts the small ones, and splits
skewed keys in shuffle joins with the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.expressions import money_sum, parse_timestamp, promo_label, qcol
from starling.operators.keys import number_rows, number_within
from starling.operators.transforms import money_columns, trim_headers
from starling.session import is_shuffled

PRODUCT_PLACEHOLDER = (-1, "PRODUCT00000", "No Product", "No Product")
CAMPAIGN_PLACEHOLDER = (-1, "CAMPAIGN00000", "No Campaign", "No Campaign", 0.0)

FACT_COLUMNS = [
    "ORDER_REFERENCE_NUMBER", "USER_REFERENCE_NUMBER", "PRODUCT_REFERENCE_NUMBER",
    "CAMPAIGN_REFERENCE_NUMBER", "STAFF_REFERENCE_NUMBER", "MERCHANT_REFERENCE_NUMBER",
    "ORDER_ID", "ORDER_ESTIMATED_ARRIVAL", "ORDER_TRANSACTION_DATE", "ORDER_PRICE",
    "ORDER_QUANTITY", "DELAY_IN_DAYS", "ORDER_W_PROMO",
]

LINE_TABLES = ("line_item_data_prices", "line_item_data_products")
LINE_PAIRS = "line_pairs"

DIMENSION_KEYS = {
    "dim_user": ("USER_REFERENCE_NUMBER", "USER_ID"),
    "dim_product": ("PRODUCT_REFERENCE_NUMBER", "PRODUCT_ID"),
    "dim_campaign": ("CAMPAIGN_REFERENCE_NUMBER", "CAMPAIGN_ID"),
    "dim_merchant": ("MERCHANT_REFERENCE_NUMBER", "MERCHANT_ID"),
    "dim_staff": ("STAFF_REFERENCE_NUMBER", "STAFF_ID"),
}


# ---------------------------------------------------------------- joins

def join_user_profile(users: DataFrame, cards: DataFrame,
                      jobs: DataFrame | None = None) -> DataFrame:
    """Cleaned users, left outer joined to cards (and jobs) on USER_ID.

    Output: the user columns except SOURCE_FILE, then CREDIT_CARD_NUMBER and
    ISSUING_BANK, then JOB_TITLE and JOB_LEVEL (NULL without a job feed).
    """
    user_cols = [c for c in users.columns if c != "SOURCE_FILE"]
    u = users.select(*[qcol(c) for c in user_cols])
    c = cards.select(F.col("USER_ID").alias("__card_user"), "CREDIT_CARD_NUMBER",
                     "ISSUING_BANK")
    out = u.join(c, F.col("USER_ID") == F.col("__card_user"), "left").drop("__card_user")
    if jobs is not None:
        j = jobs.select(F.col("USER_ID").alias("__job_user"), "JOB_TITLE", "JOB_LEVEL")
        out = out.join(j, F.col("USER_ID") == F.col("__job_user"), "left").drop("__job_user")
    else:
        out = out.select("*", F.lit(None).cast("string").alias("JOB_TITLE"),
                         F.lit(None).cast("string").alias("JOB_LEVEL"))
    return out


def join_order_lines(orders: DataFrame, prices: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows x price lines x product lines, all on order_id alone
    (an order with m price and n product lines gives m x n rows)."""
    o = orders.select("order_id", "user_id")
    p = prices.select(F.col("order_id").alias("__p_order"), "price", "quantity")
    q = products.select(F.col("order_id").alias("__q_order"), "product_id")
    return (o.join(p, F.col("order_id") == F.col("__p_order"), "left")
            .join(q, F.col("order_id") == F.col("__q_order"), "left")
            .select("order_id", "user_id", "price", "quantity", "product_id"))


def join_order_attributes(orders: DataFrame, delays: DataFrame, campaign_uses: DataFrame,
                          bridge: DataFrame) -> DataFrame:
    """Order rows with every delay row, campaign use and bridge row of the
    same order id (left outer; repeats multiply)."""
    o = orders.select("order_id", "user_id")
    d = delays.select(F.col("order_id").alias("__d_order"), "delay_in_days")
    c = campaign_uses.select(F.col("ORDER_ID").alias("__c_order"), "CAMPAIGN_ID", "AVAILED")
    b = bridge.select(F.col("ORDER_ID").alias("__b_order"), "MERCHANT_ID", "STAFF_ID")
    return (o.join(d, F.col("order_id") == F.col("__d_order"), "left")
            .join(c, F.col("order_id") == F.col("__c_order"), "left")
            .join(b, F.col("order_id") == F.col("__b_order"), "left")
            .select("order_id", "user_id", "delay_in_days", "CAMPAIGN_ID", "AVAILED",
                    "MERCHANT_ID", "STAFF_ID"))


# ---------------------------------------------------------------- dimensions

def _with_placeholder(numbered: DataFrame, row: tuple) -> DataFrame:
    spark = numbered.sparkSession
    extra = spark.createDataFrame([row], numbered.schema)
    return numbered.unionByName(extra)


def dim_product(products: DataFrame) -> DataFrame:
    body = products.select("PRODUCT_ID", "PRODUCT_NAME", "PRODUCT_TYPE")
    return _with_placeholder(number_rows(body, ["PRODUCT_ID"], "PRODUCT_REFERENCE_NUMBER"),
                             PRODUCT_PLACEHOLDER)


def dim_campaign(campaigns: DataFrame) -> DataFrame:
    body = campaigns.select("CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_DESCRIPTION",
                            F.col("DISCOUNT").cast("double").alias("CAMPAIGN_DISCOUNT"))
    return _with_placeholder(number_rows(body, ["CAMPAIGN_ID"], "CAMPAIGN_REFERENCE_NUMBER"),
                             CAMPAIGN_PLACEHOLDER)


def dim_merchant(merchants: DataFrame) -> DataFrame:
    body = merchants.select(
        "MERCHANT_ID", F.col("NAME").alias("MERCHANT_NAME"),
        F.col("STREET").alias("MERCHANT_STREET"), F.col("CITY").alias("MERCHANT_CITY"),
        F.col("STATE").alias("MERCHANT_STATE"), F.col("COUNTRY").alias("MERCHANT_COUNTRY"),
        F.col("CONTACT_NUMBER").alias("MERCHANT_CONTACT_NUMBER"),
        F.col("CREATION_DATE").alias("MERCHANT_CREATION_DATE"))
    return number_rows(body, ["MERCHANT_ID"], "MERCHANT_REFERENCE_NUMBER")


def dim_staff(staff: DataFrame) -> DataFrame:
    body = staff.select(
        "STAFF_ID", F.col("NAME").alias("STAFF_NAME"),
        F.col("JOB_LEVEL").alias("STAFF_JOB_LEVEL"), F.col("STREET").alias("STAFF_STREET"),
        F.col("CITY").alias("STAFF_CITY"), F.col("STATE").alias("STAFF_STATE"),
        F.col("COUNTRY").alias("STAFF_COUNTRY"),
        F.col("CONTACT_NUMBER").alias("STAFF_CONTACT_NUMBER"),
        F.col("CREATION_DATE").alias("STAFF_CREATION_DATE"))
    return number_rows(body, ["STAFF_ID"], "STAFF_REFERENCE_NUMBER")


def dim_user(profile: DataFrame) -> DataFrame:
    """The user dimension from :func:`join_user_profile` rows."""
    body = profile.select(
        "USER_ID",
        *[F.col(c).alias(f"USER_{c}") for c in
          ("CREATION_DATE", "NAME", "STREET", "STATE", "CITY", "COUNTRY", "BIRTHDATE",
           "GENDER", "DEVICE_ADDRESS")],
        F.col("USER_TYPE").alias("USER_TYPE"),
        F.col("JOB_TITLE").alias("USER_JOB_TITLE"), F.col("JOB_LEVEL").alias("USER_JOB_LEVEL"),
        F.col("CREDIT_CARD_NUMBER").alias("USER_CREDIT_CARD_NUMBER"),
        F.col("ISSUING_BANK").alias("USER_ISSUING_BANK"))
    return number_rows(body, ["USER_ID"], "USER_REFERENCE_NUMBER")


def unknown_members(dims: Mapping[str, DataFrame]) -> DataFrame:
    """Placeholder rows (reference number below 1) of the dimensions."""
    parts = []
    for name, (ref, key) in DIMENSION_KEYS.items():
        if name not in dims:
            continue
        d = dims[name]
        label = {"dim_product": ("PRODUCT_NAME", "PRODUCT_TYPE", None),
                 "dim_campaign": ("CAMPAIGN_NAME", "CAMPAIGN_DESCRIPTION", "CAMPAIGN_DISCOUNT"),
                 "dim_user": ("USER_NAME", "USER_TYPE", None),
                 "dim_merchant": ("MERCHANT_NAME", "MERCHANT_COUNTRY", None),
                 "dim_staff": ("STAFF_NAME", "STAFF_JOB_LEVEL", None)}[name]
        discount = (F.col(label[2]).cast("double") if label[2]
                    else F.lit(None).cast("double"))
        parts.append(d.filter(F.col(ref) < 1).select(
            F.lit(name).alias("dimension"), F.col(ref).cast("bigint").alias("reference_number"),
            F.col(key).alias("natural_key"), F.col(label[0]).alias("name"),
            F.col(label[1]).cast("string").alias("detail"), discount.alias("discount")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_keys(dims: Mapping[str, DataFrame]) -> DataFrame:
    """Key report per dimension: NULL or repeated reference numbers, NULL
    natural keys (these fail the check) and repeated natural keys (reported
    only).  Rows are never dropped."""
    parts = []
    for name, (ref, key) in DIMENSION_KEYS.items():
        if name not in dims:
            continue
        d = dims[name]
        totals = d.agg(F.count(F.lit(1)).alias("row_count"),
                       F.count_if(F.col(ref).isNull()).alias("null_reference_numbers"),
                       F.count_distinct(F.col(ref)).alias("__distinct_refs"),
                       F.count_if(F.col(key).isNull()).alias("null_natural_keys"))
        repeated = (d.filter(F.col(key).isNotNull()).groupBy(key).count()
                    .agg(F.count_if(F.col("count") > 1).alias("repeated_natural_keys")))
        parts.append(totals.crossJoin(repeated).select(
            F.lit(name).alias("dimension"), "row_count", "null_reference_numbers",
            (F.col("row_count") - F.col("__distinct_refs") - F.col("null_reference_numbers"))
            .alias("repeated_reference_numbers"),
            "null_natural_keys", F.col("repeated_natural_keys").cast("bigint"),
            ((F.col("null_reference_numbers") == 0)
             & (F.col("row_count") - F.col("__distinct_refs") - F.col("null_reference_numbers") == 0)
             & (F.col("null_natural_keys") == 0)).alias("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- fact

def _lookup(left: DataFrame, key: str, dim: DataFrame, dim_key: str, ref: str) -> DataFrame:
    """Left outer lookup of ``ref`` by natural key; repeats multiply."""
    d = dim.filter(F.col(ref) >= 1).select(F.col(dim_key).alias(f"__{ref}_key"), ref)
    return (left.join(d, F.col(key) == F.col(f"__{ref}_key"), "left")
            .drop(f"__{ref}_key"))


def with_references(cleaned: Mapping[str, DataFrame],
                    dims: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The cleaned order tables, by family, with the dimensions' reference
    numbers.  Repeated natural keys in a dimension multiply rows."""
    orders = cleaned["order_data"].select("order_id", "user_id", "estimated_arrival", "transaction_date")
    bridge = cleaned["order_with_merchant_data"].select("ORDER_ID", "MERCHANT_ID", "STAFF_ID")
    bridge = _lookup(bridge, "STAFF_ID", dims["dim_staff"], "STAFF_ID", "STAFF_REFERENCE_NUMBER")
    return dict(cleaned) | {
        "order_data": _lookup(orders, "user_id", dims["dim_user"], "USER_ID",
                              "USER_REFERENCE_NUMBER").drop("user_id"),
        "line_item_data_products": _lookup(
            cleaned["line_item_data_products"].drop("source_file"), "product_id",
            dims["dim_product"], "PRODUCT_ID", "PRODUCT_REFERENCE_NUMBER"),
        "transactional_campaign_data": _lookup(
            cleaned["transactional_campaign_data"].select("ORDER_ID", "CAMPAIGN_ID", "AVAILED"),
            "CAMPAIGN_ID", dims["dim_campaign"], "CAMPAIGN_ID",
            "CAMPAIGN_REFERENCE_NUMBER").drop("CAMPAIGN_ID"),
        "order_with_merchant_data": _lookup(
            bridge, "MERCHANT_ID", dims["dim_merchant"], "MERCHANT_ID",
            "MERCHANT_REFERENCE_NUMBER").drop("MERCHANT_ID", "STAFF_ID"),
    }


def joined_orders(tables: Mapping[str, DataFrame], paired: bool = False) -> DataFrame:
    """Fact rows before defaults and numbering, from :func:`with_references`.

    With ``paired`` false each price line of an order meets every product
    line of it (order x price line x product line); with ``paired`` true a
    price line meets only the product line of its own line number (both
    inputs then carry ``__line``, or :func:`with_line_pairs` has paired them).
    """
    o = tables["order_data"].select(
        F.col("order_id").alias("ORDER_ID"), F.col("estimated_arrival").alias("ORDER_ESTIMATED_ARRIVAL"),
        F.col("transaction_date").alias("ORDER_TRANSACTION_DATE"), "USER_REFERENCE_NUMBER")
    with_lines = (o.join(_line_pairs(tables), F.col("ORDER_ID") == F.col("__l_order"), "left") if paired else
                  with_all_lines(o, tables["line_item_data_prices"], tables["line_item_data_products"]))
    d = tables["order_delays"].select(F.col("order_id").alias("__d_order"), "delay_in_days")
    c = tables["transactional_campaign_data"].withColumnRenamed("ORDER_ID", "__c_order")
    b = tables["order_with_merchant_data"].withColumnRenamed("ORDER_ID", "__b_order")
    key = F.col("ORDER_ID")
    return (with_lines.join(d, key == F.col("__d_order"), "left")
            .join(c, key == F.col("__c_order"), "left")
            .join(b, key == F.col("__b_order"), "left"))


def rows_per_order(tables: Mapping[str, DataFrame], paired: bool = False) -> DataFrame:
    """How many rows :func:`joined_orders` has for each order id (ORDER_ID,
    ``count``), from the sides' own counts, without multiplying rows."""
    sides = ([(_line_pairs(tables), "__l_order")] if paired else
             [(tables[t], "order_id") for t in LINE_TABLES])
    sides += [(tables["order_delays"], "order_id"), (tables["transactional_campaign_data"], "ORDER_ID"),
              (tables["order_with_merchant_data"], "ORDER_ID")]
    out, total = tables["order_data"].groupBy(F.col("order_id").alias("ORDER_ID")).agg(
        F.count(F.lit(1)).alias("__orders")), F.col("__orders")
    for i, (side, key) in enumerate(sides):
        counted = side.groupBy(F.col(key).alias(f"__id{i}")).agg(F.count(F.lit(1)).alias(f"__n{i}"))
        out = out.join(counted, F.col("ORDER_ID") == F.col(f"__id{i}"), "left")
        total = total * F.coalesce(F.col(f"__n{i}"), F.lit(1))
    return out.select("ORDER_ID", total.alias("count"))


def fact_rows(orders: DataFrame, prices: DataFrame, products: DataFrame, delays: DataFrame,
              campaign_uses: DataFrame, bridge: DataFrame, dims: Mapping[str, DataFrame],
              paired: bool = False) -> DataFrame:
    """:func:`joined_orders` straight from cleaned tables, for a single pass."""
    return joined_orders(with_references({
        "order_data": orders, "line_item_data_prices": prices, "line_item_data_products": products,
        "order_delays": delays, "transactional_campaign_data": campaign_uses,
        "order_with_merchant_data": bridge}, dims), paired)


def lookup_dimension_keys(joined: DataFrame) -> DataFrame:
    return joined.select("ORDER_ID", "USER_REFERENCE_NUMBER", "PRODUCT_REFERENCE_NUMBER",
                         "CAMPAIGN_REFERENCE_NUMBER", "STAFF_REFERENCE_NUMBER",
                         "MERCHANT_REFERENCE_NUMBER")


def fact_measures(joined: DataFrame) -> DataFrame:
    """Apply the fact defaults: unknown product/campaign -1, missing
    measures 0, promo label from the availed flag."""
    return joined.select(
        F.col("USER_REFERENCE_NUMBER").cast("bigint").alias("USER_REFERENCE_NUMBER"),
        F.coalesce(F.col("PRODUCT_REFERENCE_NUMBER"), F.lit(-1)).cast("bigint")
        .alias("PRODUCT_REFERENCE_NUMBER"),
        F.coalesce(F.col("CAMPAIGN_REFERENCE_NUMBER"), F.lit(-1)).cast("bigint")
        .alias("CAMPAIGN_REFERENCE_NUMBER"),
        F.col("STAFF_REFERENCE_NUMBER").cast("bigint").alias("STAFF_REFERENCE_NUMBER"),
        F.col("MERCHANT_REFERENCE_NUMBER").cast("bigint").alias("MERCHANT_REFERENCE_NUMBER"),
        "ORDER_ID", "ORDER_ESTIMATED_ARRIVAL", "ORDER_TRANSACTION_DATE",
        F.coalesce(F.col("price"), F.lit(0.0)).cast("double").alias("ORDER_PRICE"),
        F.coalesce(F.col("quantity"), F.lit(0.0)).cast("double").alias("ORDER_QUANTITY"),
        F.coalesce(F.col("delay_in_days"), F.lit(0)).cast("bigint").alias("DELAY_IN_DAYS"),
        promo_label(F.col("AVAILED")).alias("ORDER_W_PROMO"))


def with_all_lines(orders: DataFrame, prices: DataFrame, products: DataFrame) -> DataFrame:
    """Every price line of an order with every product line of it.  An order
    with lines of one kind only keeps those."""
    p = prices.select(F.col("order_id").alias("__p_order"), "price", "quantity")
    q = products.select(F.col("order_id").alias("__q_order"), "PRODUCT_REFERENCE_NUMBER")
    return (orders.join(p, F.col("ORDER_ID") == F.col("__p_order"), "left")
            .join(q, F.col("ORDER_ID") == F.col("__q_order"), "left"))


def with_line_pairs(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The order tables with one table of paired lines in place of price lines
    and product lines.  Pairing shuffles by order id and line number, so store the
    pairs where they are joined more than once."""
    lines = paired_lines(*[tables[t] for t in LINE_TABLES], ["PRODUCT_REFERENCE_NUMBER"])
    return {t: df for t, df in tables.items() if t not in LINE_TABLES} | {
        LINE_PAIRS: lines.withColumnRenamed("__l_order", "order_id").drop("product_id")}


def _line_pairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    lines = (tables if LINE_PAIRS in tables else with_line_pairs(tables))[LINE_PAIRS]
    return lines.withColumnRenamed("order_id", "__l_order")


def numbered_lines(staged: DataFrame, clean) -> DataFrame:
    """Number staged line rows 1, 2, ... within each order id by
    source_file then row_index (ties by the other columns, identical rows
    once), then clean them keeping the number in ``__line``.  Money is looked
    for in the staged rows, which need no shuffle for it."""
    numbered = number_within(staged, "order_id", ["source_file", "row_index"], "__line")
    return clean(numbered, partitioned=True, money=money_columns(trim_headers(staged)))


def paired_lines(prices: DataFrame, products: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Each price line with the product line of the same order and line
    number; product lines without such a price line are absent."""
    p = prices.select(F.col("order_id").alias("__l_order"), "price", "quantity",
                      F.col("__line").alias("__p_line"))
    q = products.select(F.col("order_id").alias("__q_order"), "product_id", *carry,
                        F.col("__line").alias("__q_line"))
    return (p.join(q, (F.col("__l_order") == F.col("__q_order"))
                   & (F.col("__p_line") == F.col("__q_line")), "left")
            .select("__l_order", "price", "quantity", "product_id", *carry))


def fact_order(joined: DataFrame, orders: DataFrame | None = None,
               counts: DataFrame | None = None) -> DataFrame:
    """Number the fact rows by ORDER_ID then every other column.  ``orders``
    can give the ORDER_IDs, to cut them into ranges without the joins, and
    ``counts`` the rows of each (:func:`rows_per_order`), to run the joins once."""
    measured = fact_measures(joined)
    numbered = number_rows(measured, ["ORDER_ID"], "ORDER_REFERENCE_NUMBER", keys=orders, counts=counts)
    return numbered.select(*FACT_COLUMNS)


def revenue_by_type(orders: DataFrame, prices: DataFrame, products: DataFrame,
                    dim_products: DataFrame) -> DataFrame:
    """Sum of price x quantity and of quantity per product type.

    Order rows meet their price lines, each price line its own product line
    (paired by line number), each product line every dimension row of its
    id; unmatched lines count under the placeholder's type 'No Product'.
    """
    placeholder_type = PRODUCT_PLACEHOLDER[3]
    d = dim_products.filter(F.col("PRODUCT_REFERENCE_NUMBER") >= 1).select(
        F.col("PRODUCT_ID").alias("__pid"), "PRODUCT_TYPE")
    typed = products.join(d, F.col("product_id") == F.col("__pid"), "left")
    lines = paired_lines(prices, typed, ["PRODUCT_TYPE"])
    o = orders.select(F.col("order_id").alias("__o_order"))
    joined = o.join(lines, F.col("__o_order") == F.col("__l_order"), "left")
    price = F.coalesce(F.col("price"), F.lit(0.0))
    quantity = F.coalesce(F.col("quantity"), F.lit(0.0))
    return (joined.groupBy(F.coalesce(F.col("PRODUCT_TYPE"), F.lit(placeholder_type))
                           .alias("PRODUCT_TYPE"))
            .agg(money_sum(price * quantity).alias("revenue"),
                 money_sum(quantity).alias("units")))


# ---------------------------------------------------------------- presentation

#: What dashboards read from each dimension.
PRESENTED = {
    "dim_product": ["PRODUCT_ID", "PRODUCT_NAME", "PRODUCT_TYPE"],
    "dim_campaign": ["CAMPAIGN_ID", "CAMPAIGN_NAME"],
    "dim_merchant": ["MERCHANT_ID", "MERCHANT_NAME", "MERCHANT_COUNTRY"],
    "dim_staff": ["STAFF_ID", "STAFF_NAME"],
    "dim_user": ["USER_ID", "USER_COUNTRY", "USER_TYPE", "USER_JOB_TITLE"],
}


def presentation_sales(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """One flat row for each fact row, with names in place of reference
    numbers.  Reference numbers are unique, so no row is added or lost.

    A dimension too large to broadcast is shuffled together with what it joins.
    Where there are several, names are looked up from the reference numbers alone and
    brought back by ORDER_REFERENCE_NUMBER, so the wide fact rows are shuffled
    once, not once for each of them."""
    named = {DIMENSION_KEYS[d][0]: dims[d].select(DIMENSION_KEYS[d][0], *columns)
             for d, columns in PRESENTED.items()}
    large = [ref for ref, names in named.items() if is_shuffled(names)]
    flat = fact
    if len(large) > 1:
        for ref in large:
            found = fact.select("ORDER_REFERENCE_NUMBER", ref).join(named.pop(ref), ref).drop(ref)
            flat = flat.join(found, "ORDER_REFERENCE_NUMBER", "left")
    for ref, names in named.items():
        flat = flat.join(names, ref, "left")
    date = parse_timestamp(F.col("ORDER_TRANSACTION_DATE")).cast("date")
    return flat.select(
        "ORDER_REFERENCE_NUMBER", "ORDER_ID", date.alias("ORDER_DATE"),
        *PRESENTED["dim_product"], *PRESENTED["dim_campaign"], "ORDER_W_PROMO",
        *PRESENTED["dim_merchant"], *PRESENTED["dim_staff"], *PRESENTED["dim_user"],
        "ORDER_PRICE", "ORDER_QUANTITY",
        (F.col("ORDER_PRICE") * F.col("ORDER_QUANTITY")).alias("SALES"), "DELAY_IN_DAYS")
