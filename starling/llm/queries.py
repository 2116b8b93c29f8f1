"""The corpus operations applied to stored tables, each over every row.

The functions take a session and the folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import (
    benchmark_overlap, licences, main_text, manifest, mixing, packing, privacy, quality, repeats,
    search, simhash, url_rules)
from starling.session import checkpoint_dir
from starling.sources.tables import read_staged


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality signals and verdict of every document."""
    docs = read_staged(spark, source_dir, "documents")
    checkpoint_dir(spark)
    measured = quality.measure(docs.select("doc_id", "text", "lang")).drop("text").checkpoint()
    return quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "character_distance", "word_distance")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_staged(spark, source_dir, "pages")
    return main_text.extract_main_text(pages.select("page_id", "url", "html"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_staged(spark, source_dir, "documents"))


def licence_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licences.scan(read_staged(spark, source_dir, "documents"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return benchmark_overlap.find_overlaps(read_staged(spark, source_dir, "documents"),
                                           read_staged(spark, source_dir, "benchmark"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = read_staged(spark, source_dir, "documents").select("doc_id", "text")
    base = privacy.listed(*privacy.KINDS)
    return privacy.find_personal_data(docs).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in privacy.KINDS],
        F.sha2(base, 256).alias("base_sha256"),
        privacy.listed(*privacy.KINDS, privacy.TERM).alias("spans"))


#: How much more than an even share the first sources of the corpus get.
SOURCE_WEIGHTS = {"src0": 4.0, "src1": 3.0, "src2": 2.0}


def mixed_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document in a stream that keeps the source weights."""
    docs = read_staged(spark, source_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs, SOURCE_WEIGHTS)


URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked by its URL."""
    pages = read_staged(spark, source_dir, "pages").select("page_id", "url")
    return url_rules.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    return repeats.remove_repeats(read_staged(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: One row in so many is checked against an altered version of itself.
ALTERED_ONE_IN = 7


def verified_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hash tree over all documents, and whether each row's proof holds.
    Some rows are checked with another length than the tree was built from."""
    docs = read_staged(spark, source_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % ALTERED_ONE_IN == 0
    given = [*fields[:3], F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars")), fields[4]]
    rows = manifest.manifest(docs, manifest.row_digest(fields), carried={"given": manifest.row_digest(given)})
    folded = rows.withColumn("folded_root", manifest.fold(F.col("given"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", manifest.digest(F.array_join("path.digest", "")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(read_staged(spark, source_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item."""
    return search.search(read_staged(spark, source_dir, "documents"),
                         read_staged(spark, source_dir, "benchmark"))
