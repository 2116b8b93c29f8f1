"""The department run follows its feed, and the readers keep values exact."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starling.functions.expressions import money_sum, normalize_bank_name
from starling.sources.feeds import read_parquet_feed


def _feed(folder, files):
    folder.mkdir()
    for name, ids in files.items():
        rows = "".join(f"{i},thing {i},tools\n" for i in ids)
        (folder / name).write_text("product_id,product_name,product_type\n" + rows)
    return str(folder)


def _ids(spark, table):
    return sorted(str(r[0]) for r in table.select("PRODUCT_ID").collect())


def test_nanoseconds_are_cut_to_microseconds(spark, tmp_path):
    path = str(tmp_path / "n.parquet")
    values = [1_600_000_000_234_567_890, -1]
    pq.write_table(pa.table({"t": pa.array(values, pa.timestamp("ns"))}), path)
    got = read_parquet_feed(spark, path).select(F.col("t").cast("string")).collect()
    assert [r[0] for r in got] == ["2020-09-13 12:26:40.234567", "1969-12-31 23:59:59.999999"]


def test_every_glued_bank_gets_a_space(spark):
    df = spark.createDataFrame([("xbankbank",)], "b string")
    assert df.select(normalize_bank_name(F.col("b"))).first()[0] == "X BANK BANK"


def test_a_price_beyond_the_money_type_is_missing(spark):
    df = spark.createDataFrame([(1e30,), (2.5,)], "p double")
    assert df.select(money_sum(F.col("p"))).first()[0] == 2.5
