"""Tables are replaced in one step, layers as a whole, by any process."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from starling.sources.store import TableStore


def _values(df):
    return sorted(r[0] for r in df.collect())


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "tables")


def _failing(spark):
    return spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("broken"))).otherwise(
        F.col("id")).cast("bigint").alias("id"))


def test_a_failed_write_leaves_the_old_table(spark, root):
    store = TableStore(spark, root)
    store.write(spark.range(3), "ns", "t")
    with pytest.raises(Exception, match="broken"):
        TableStore(spark, root).write(_failing(spark), "ns", "t")
    for reader in (store, TableStore(spark, root)):
        assert _values(reader.read("ns", "t")) == [0, 1, 2]
    assert len(store.superseded("ns")) <= 1  # what the failed write left


def test_a_table_can_be_written_from_itself(spark, root):
    store = TableStore(spark, root)
    store.write(spark.range(4), "ns", "t")
    store.write(store.read("ns", "t").where("id > 1"), "ns", "t")
    assert _values(TableStore(spark, root).read("ns", "t")) == [2, 3]
    assert store.superseded("ns") == []


def test_write_if_absent_keeps_a_table_of_another_process(spark, root):
    TableStore(spark, root).write_if_absent(spark.range(2), "ns", "MixedCase")
    kept = TableStore(spark, root).write_if_absent(spark.range(9), "ns", "MixedCase")
    assert _values(kept) == [0, 1]
    assert TableStore(spark, root).tables("ns") == ["MixedCase"]


def test_a_layer_is_replaced_as_a_whole(spark, root):
    TableStore(spark, root).write(spark.range(1), "ns", "old")
    store, reader = TableStore(spark, root), TableStore(spark, root)
    with store.replacing("ns"):
        store.write(spark.range(2), "ns", "new")
        assert (store.tables("ns"), reader.tables("ns")) == (["new"], ["old"])
        assert _values(reader.read("ns", "old")) == [0]
    assert reader.tables("ns") == ["new"]
    assert len(reader.superseded("ns")) == 1
    with pytest.raises(RuntimeError), store.replacing("ns"):
        store.write(spark.range(3), "ns", "new")
        raise RuntimeError
    assert _values(reader.read("ns", "new")) == [0, 1]


def test_tables_stored_by_a_column_join_on_it_without_a_shuffle(spark, root):
    writer = TableStore(spark, root)
    rows = spark.range(1000).select((F.col("id") % 97).cast("string").alias("order_id"), "id")
    for table in ("a", "b"):
        writer.write(rows.repartition("order_id"), "ns", table, bucket_by="order_id")
    store = TableStore(spark, root)
    joined = store.read("ns", "a").hint("merge").join(store.read("ns", "b"), "order_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == rows.join(rows, "order_id").count()


def test_merged_fragments_are_read_in_one_scan_for_each_set_of_types(spark, root):
    store = TableStore(spark, root)
    for i in range(6):
        frame = spark.createDataFrame([(f"k{i}", i)], "k string, v bigint")
        store.write(frame.select("v", "k") if i % 2 else frame, "ns", f"part {i}_cleaned")
    store.write(spark.createDataFrame([("x", "1.5")], "k string, v string"), "ns", "part_9_cleaned")
    merged = store.read_merged("ns", store.tables("ns"))
    assert merged.columns == ["k", "v", "original_table_name"]
    assert sorted(map(tuple, merged.collect())) == [
        *[(f"k{i}", str(i), f"part {i}_cleaned") for i in range(6)], ("x", "1.5", "part_9_cleaned")]
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
