"""Feed readers on files that the tests write."""

from __future__ import annotations

import csv
import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from starling.sources.feeds import read_csv_feed, read_html_feed, read_parquet_feed

SPLIT = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def small_splits(spark):
    """Splits of 2,000 bytes, so that small files are read by many tasks."""
    before = spark.conf.get(SPLIT)
    opening = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set(SPLIT, "2000b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set(SPLIT, before)
    spark.conf.set("spark.sql.files.openCostInBytes", opening)


def _write(path, rows, end="\n"):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=end).writerows([("", "text", "more, or less"), *rows])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_file_with_quoted_line_breaks_is_read_by_many_tasks(spark, tmp_path, small_splits, end):
    random.seed(5)
    parts = ["a", 'say "hi"', "\n", "\n\n", ",", "é", " ", '"', "x" * 30]
    rows = [(i, "t" + "".join(random.choices(parts, k=random.randint(0, 12))), f"m{i}")
            for i in range(1500)]
    rows[700] = (700, "long " + "line\n" * 2000, "m")  # lies in several splits
    _write(tmp_path / "one.csv", rows, end)
    _write(tmp_path / "two.csv", rows[:300], end)
    found = read_csv_feed(spark, str(tmp_path), source_column="file")
    assert found.columns == ["row_index", "text", "more, or less", "file"]
    assert found.rdd.getNumPartitions() > 20
    assert sorted(map(tuple, found.collect())) == sorted(
        [(*r, "one.csv") for r in rows] + [(*r, "two.csv") for r in rows[:300]])


def test_a_large_file_with_an_unclosed_quote_fails(spark, tmp_path, small_splits):
    _write(tmp_path / "bad.csv", [(i, "a\nb", "c") for i in range(1000)])
    with open(tmp_path / "bad.csv", "a", encoding="utf-8") as file:
        file.write('1000,"never closed,c\n')  # damaged on purpose
    with pytest.raises(Exception):
        read_csv_feed(spark, str(tmp_path)).collect()


def test_a_given_schema_reads_each_page_once(spark, tmp_path):
    page = "<table><tr><th>id</th><th>{}</th></tr><tr><td>{}</td><td>{}</td></tr></table>"
    (tmp_path / "a.html").write_text(page.format("name", 1, "Ann"))
    (tmp_path / "b.html").write_text(page.format("town", 2, "Rome"))
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("pages", "reading pages with a schema")
    found = read_html_feed(spark, str(tmp_path), "name string, id bigint, size double")
    assert not jobs.getJobIdsForGroup("pages")  # nothing was read to find the columns
    assert sorted(map(tuple, found.collect()), key=str) == [("Ann", 1, None), (None, 2, None)]
    free = read_html_feed(spark, str(tmp_path))
    assert free.columns == ["id", "name", "town"]
    with pytest.raises(ValueError):
        read_html_feed(spark, str(tmp_path), "id array<int>")


def test_nanosecond_files_read_at_once_leave_no_setting_behind(spark, tmp_path):
    moments = pa.table({"at": pa.array([1_500_000_000_123_456_789, None], pa.timestamp("ns"))})
    for i in range(8):
        pq.write_table(moments, tmp_path / f"{i}.parquet")
    with ThreadPoolExecutor(8) as pool:
        found = list(pool.map(lambda i: read_parquet_feed(spark, f"{tmp_path}/{i}.parquet").collect(),
                              range(8)))
    assert all({r["at"] for r in rows} == {dt.datetime(2017, 7, 14, 2, 40, 0, 123456), None}
               for rows in found)
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"
