"""From raw documents to a training stream.

Five stages, each stored and read again before the next: documents that fail
the quality rules go, one document of each near-duplicate group stays,
documents with benchmark passages go, personal data is masked, and the rest is
mixed to the source weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import benchmark_overlap, mixing, privacy, quality, simhash
from starling.llm.columns import name, where_computed
from starling.llm.queries import SOURCE_WEIGHTS
from starling.session import scratch_root
from starling.sources.tables import read_staged


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    # The row travels in one column, so that no signal takes the place of one of its own.
    rows = docs.select(F.struct(*[name(c) for c in docs.columns]).alias("document"), "text", "lang")
    judged = quality.judge(quality.measure(rows))
    return where_computed(judged, F.col("kept")).select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return simhash.keep_first(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return benchmark_overlap.drop_contaminated(docs, read_staged(spark, source_dir, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    masked = privacy.mask(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_stream(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return mixing.mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", uncontaminated_documents),
    ("personal data", masked_documents),
    ("source weights", training_stream),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of ``source_dir`` after all stages."""
    docs = read_staged(spark, source_dir, "documents")
    root = scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
