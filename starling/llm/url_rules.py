"""Which pages to fetch or keep, judged by their URL alone.

Given rules name a host (with its subdomains) and a path prefix; the longest
one that fits decides.  Pages no rule fits are judged by association rules:
the URLs that the given rules do decide are labelled examples, FP-growth finds
the combinations of URL tokens that go with a block, and combinations with
enough support and confidence block other URLs too.  Each combination is indexed
under its rarest token, so a URL is compared only with those it may hold.
What nothing blocks is allowed.

Tokens are the ending, the labels and the number of labels of the host, and
the folders of the path with their depth.

A null URL, or one without ``://``, has an empty host and path and is allowed.
Repeated rows get the same answer each.  Without a labelled URL nothing is mined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.columns import ASCII_LOWER, ASCII_UPPER, name, replace_columns
from starling.session import scratch_root

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
BLOCKED = "verdict=block"

Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ASCII_UPPER, ASCII_LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _given(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (length, rule, verdict), or null."""
    fits = [F.when(((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host)))
                   & F.startswith(F.col("path"), F.lit(path)),
                   F.struct(F.lit(len(host + path)).alias("length"), F.lit(host + path).alias("rule"),
                            F.lit(verdict).alias("verdict")))
            for verdict, host, path in rules]
    return F.array_max(F.array(*fits))


def tokens() -> Column:
    """The tokens of ``host`` and ``path``."""
    labels = F.array_remove(F.split("host", r"\."), "")
    # The last piece of a path names the page itself.
    folders = F.slice(F.split("path", "/"), F.lit(2), F.greatest(F.size(F.split("path", "/")) - 2, F.lit(0)))
    return F.array_distinct(F.concat(
        F.array(F.concat(F.lit("ending="), F.substring_index("host", ".", -1)),
                F.concat(F.lit("labels="), F.size(labels).cast("string"))),
        F.transform(labels, lambda x: F.concat(F.lit("host="), x)),
        F.transform(folders, lambda x, i: F.concat(F.lit("folder"), i.cast("string"), F.lit("="), x))))


def mine(urls: DataFrame) -> DataFrame:
    """Token combinations that go with a block: ``rarest``, the token to index
    them by, and ``wanted``, all tokens.  ``urls`` has tokens and verdict."""
    examples = urls.where("verdict is not null").select(F.when(
        F.col("verdict") == "block", F.concat("tokens", F.array(F.lit(BLOCKED)))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(examples)
    frequency = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    blocking = (model.associationRules.where(F.col("consequent")[0] == BLOCKED)
                .select(F.sort_array("antecedent").alias("wanted")))
    return (blocking.select("wanted", F.explode("wanted").alias("token")).join(frequency, "token")
            .groupBy("wanted").agg(F.min_by("token", F.struct("freq", "token")).alias("rarest")))


def judge(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` (the given rule
    that decided, or null) and ``verdict``.  Rules are (verdict, host, path)."""
    parsed = replace_columns(pages, {"host": host_of(name(url)), "path": path_of(name(url))})
    given = parsed.withColumn("__given", _given(rules))
    keys = given.select("host", "path", F.col("__given.verdict").alias("verdict"), tokens().alias("tokens"))
    root = scratch_root(pages.sparkSession, "url-rules")
    mine(keys).write.parquet(root)  # read back, so joins know its size
    mined = pages.sparkSession.read.parquet(root)
    blocked = (keys.where("verdict is null").select("host", "path", "tokens").distinct()
               .select("host", "path", "tokens", F.explode("tokens").alias("rarest")).join(mined, "rarest")
               .where(F.size(F.array_except("wanted", "tokens")) == 0)
               .select(F.col("host").alias("__host"), F.col("path").alias("__path")).distinct())
    joined = given.join(blocked, (F.col("host") == F.col("__host")) & (F.col("path") == F.col("__path")), "left")
    return replace_columns(joined, {
        "rule": F.col("__given.rule"),
        "verdict": F.coalesce(F.col("__given.verdict"), F.when(
            F.col("__host").isNotNull(), F.lit("block")), F.lit("allow")),
    }).drop("__given", "__host", "__path")
