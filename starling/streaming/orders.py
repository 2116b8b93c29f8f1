"""Keep the cleaned order table current as fragment files arrive.

A Structured Streaming job over a folder of staged order files: rows equal
in every column (index and source file included) are kept once, however
they are spread over batches, using Spark's streaming deduplication (its
state lives in the checkpoint); then the index column is dropped.  No
watermark is set, so late rows are always kept.  The Parquet file sink and
the checkpoint together make the output exactly-once: stopping and
restarting resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starling.functions import patterns as P
from starling.operators.transforms import drop_index, trim_headers


def clean_order_stream(spark: SparkSession, source_folder: str, schema: T.StructType,
                       sink_path: str, checkpoint_path: str, files_per_batch: int = 1,
                       fmt: str = "parquet"):
    """Start the stream and return the running query.  The default trigger
    processes what is there now and stops (rerun it on a schedule)."""
    stream = (spark.readStream.schema(schema).format(fmt)
              .option("maxFilesPerTrigger", files_per_batch).load(source_folder))
    cleaned = drop_index(trim_headers(stream).dropDuplicates(), P.INDEX_COLUMN)
    return (cleaned.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True).start(sink_path))


def run_until_caught_up(spark: SparkSession, source_folder: str, schema: T.StructType,
                        sink_path: str, checkpoint_path: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Process every file present now, then return the cleaned table as
    committed by the sink."""
    query = clean_order_stream(spark, source_folder, schema, sink_path, checkpoint_path,
                               files_per_batch)
    query.awaitTermination()
    return spark.read.parquet(sink_path)
