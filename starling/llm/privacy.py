"""Personal data in documents, and the words that give it away.

*Entities* are found by pattern: e-mail addresses, IP addresses, payment cards
(13 to 19 digits with a valid check digit) and phone numbers (9 to 15 digits).

*Disclosing terms* are found from the corpus.  A word that keeps turning up around
one entity, and seldom anywhere else, tells a reader who is meant even after the
entity is masked.  The corpus gives, for each entity and each word within
``CONTEXT_CHARACTERS`` of it, the share of the word's documents in which it stands
there, and the information this carries about the entity in bits (pointwise mutual
information).  A word that reaches both thresholds is disclosing, unless chance
explains the pair: by a bound on the binomial tail, fewer than ``MAX_CHANCE`` such
pairs may be expected in the whole corpus.  It then counts as personal data
wherever it stands.  Copies are one witness: mentions with the same text around
the entity, or with the same words around the term, count once.

Only column expressions are used.  Joins carry hashes and words; texts move only
if disclosing terms are too many to broadcast, which Spark decides by size.

Spans count code points, end exclusive.  A null text is an empty one, null and
repeated ids do no harm, repeated rows are answered each, an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.columns import name, replace_columns, text_of, where_computed, words_of
from starling.session import stored

_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Kind: what it looks like.  A match starts where a run of its characters
#: starts or where the match before ended (\G), which finds the same matches as
#: trying every character of the run, in linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
TERM = "term"

CONTEXT_CHARACTERS = 200
MAX_CHANCE = 0.01
MIN_SHARE = 0.5
MIN_BITS = 4.0
_EDGES = ".,;:!?()[]{}<>\"'*#$%&|"
_WORD = r"^[\p{L}\p{M}'’-]{3,}$"

#: Long lists are scanned, and long texts cut, in parts of this length.
_PART = 256


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of the pattern is an entity."""
    digits = F.regexp_replace(match, "[^0-9]+", "")
    if kind == "ip":
        return match.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _parts(text: Column, pattern: Column, found: str) -> Column:
    """Each match in the column ``found`` with the length of the text between
    it and the match before."""
    gaps = F.split(text, pattern, -1)
    return F.when(F.size(found) > 0, F.zip_with(
        F.slice(gaps, F.lit(1), F.size(found)), F.col(found),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match"))))


def _scan(items: Column, state: Column, empty: Column,
          step: Callable[[Column, Column], Column]) -> Column:
    """What ``step`` adds to ``out`` going through ``items``, with ``state`` as ``at``.

    Adding to a list copies it, so each part of the items fills a list of its own,
    and time grows with the number of items, not with its square."""
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / _PART).cast("int")),
                        lambda i: F.slice(items, i * _PART + 1, F.lit(_PART)))
    start = F.array(F.struct(state.alias("at"), empty.alias("out")))
    scanned = F.aggregate(parts, start, lambda done, part: F.concat(done, F.array(F.aggregate(
        part, F.struct(F.element_at(done, -1)["at"].alias("at"), empty.alias("out")), step))))
    return F.when(F.size(items) > 0, F.flatten(F.transform(scanned, lambda part: part["out"]))).otherwise(empty)


def _blocks(text: Column) -> Column:
    """A text in parts, from which :func:`_cut` takes pieces without counting
    characters from the start of the text each time."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PART}}}"), F.lit(0))


def _cut(blocks: Column, start: Column, end: Column) -> Column:
    first = F.floor(start / _PART).cast("int")
    held = F.slice(blocks, first + 1, F.floor(end / _PART).cast("int") - first + 1)
    return F.substring(F.array_join(held, ""), start - first * _PART + 1, end - start)


def _spans(parts: Column, kind: str) -> Column:
    """The entities among ``parts`` as (start, end, value)."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), end.alias("end"), x["match"].alias("value"))
        return F.struct(end.alias("at"), F.when(_holds(kind, x["match"]), F.concat(
            state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    return F.when(parts.isNull(), none).otherwise(_scan(parts, F.lit(0), none, add))


def with_entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add one column for each kind of entity: its spans, as (start, end,
    value) in order."""
    t = text_of(text)
    # Most texts have no digit or no @; a plain search says so much faster.
    possible = {kind: t.contains("@") if kind == "email" else t.rlike("[0-9]") for kind in KINDS}
    steps = replace_columns(docs, {f"__{kind}": F.when(
        possible[kind], F.regexp_extract_all(t, F.lit(p), F.lit(0))) for kind, p in PATTERNS.items()})
    steps = steps.withColumns({f"__{kind}": _parts(t, F.lit(p), f"__{kind}")
                               for kind, p in PATTERNS.items()})
    found = replace_columns(steps, {kind: _spans(F.col(f"__{kind}"), kind) for kind in KINDS})
    return found.drop(*[f"__{kind}" for kind in KINDS])


def _terms_of(text: Column) -> Column:
    """The words of a text without the punctuation around them; null for what
    holds other signs than letters."""
    return F.transform(words_of(text), lambda w: F.regexp_extract(F.btrim(w, F.lit(_EDGES)), _WORD, 0))


def _distinct_terms(text: Column) -> Column:
    return F.array_remove(F.array_distinct(_terms_of(text)), "")


def disclosing_terms(docs: DataFrame, entities: DataFrame, text: str) -> DataFrame:
    """The words that disclose an entity: ``term``.  ``entities`` is ``docs`` with
    the columns of :func:`with_entities`."""
    t = text_of(text)
    near = CONTEXT_CHARACTERS
    texts = where_computed(entities, F.greatest(*[F.size(kind) for kind in KINDS]) > 0).select(
        _blocks(t).alias("blocks"), F.flatten(F.array(*[F.col(kind) for kind in KINDS])).alias("mentions"))
    blocks = F.col("blocks")
    mentions = F.transform("mentions", lambda at: F.struct(at["value"].alias("entity"), F.concat_ws(
        "\n", _cut(blocks, F.greatest(at["start"] - near, F.lit(0)), at["start"]),
        _cut(blocks, at["end"], at["end"] + near)).alias("sides")))
    # Each surrounding of an entity once: copies are one witness.
    witnesses = stored(texts.select(F.explode(mentions).alias("at")).select("at.*").distinct(), "mentions")
    n_entity = witnesses.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    around = F.transform(F.col("terms"), lambda term, i: F.struct(term.alias("term"), F.xxhash64(
        *[F.get("terms", i + step) for step in (-2, -1, 1, 2)]).alias("between")))
    pairs = (witnesses.select("entity", F.xxhash64("sides").alias("surrounding"),
                              _terms_of(F.col("sides")).alias("terms"))
             .select("entity", "surrounding", F.explode(around).alias("x")).where("x.term != ''")
             .groupBy("entity", "x.term", "surrounding").agg(F.min("x.between").alias("between"))
             .groupBy("entity", "term").agg(F.count_distinct("between").alias("n_both")))
    # A single witness never rules out chance, as any rare word of the text would do.
    repeated = stored(pairs.where("n_both > 1"), "pairs")
    n_pairs = repeated.count()
    frequencies = (docs.select(F.explode(_distinct_terms(t)).alias("term"))
                   .groupBy("term").agg(F.count(F.lit(1)).alias("n_term")))
    total = docs.count()
    both, share_of_entity = F.col("n_both"), F.col("n_both") / F.col("n_entity")
    expected = F.least(F.col("n_term") / total, F.lit(1.0))
    # Chernoff's bound: the logarithm of the chance of so many witnesses or more.
    surprise = both * F.ln(share_of_entity / expected) + F.when(both < F.col("n_entity"), (
        F.col("n_entity") - both) * F.ln((1 - share_of_entity) / (1 - expected))).otherwise(0.0)
    share = F.least(both / F.col("n_term"), F.lit(1.0))
    return (repeated.join(n_entity, "entity").join(frequencies, "term")
            .where((share >= MIN_SHARE) & (F.log2(share_of_entity / expected) >= MIN_BITS)
                   & (surprise >= F.ln(F.lit(max(1, n_pairs) / MAX_CHANCE))))
            .select("term").distinct())


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the spans of each kind of entity and, as
    ``term``, of disclosing terms."""
    slim = docs.select(name(text))
    terms = stored(disclosing_terms(slim, with_entities(slim, text), text), "terms")
    t = text_of(text)
    # Texts stand for their rows, as a term discloses wherever it stands.
    holding = (slim.select(F.xxhash64(t).alias("__of"), F.explode(_distinct_terms(t)).alias("term"))
               .join(terms, "term").groupBy("__of")
               .agg(F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(
                   F.sort_array(F.collect_set("term"), asc=False), "|"),
                   F.lit(r")(?![\p{L}\p{N}])")).alias("__pattern")))
    joined = with_entities(docs, text).join(
        stored(holding, "terms-of-texts"), F.xxhash64(t) == F.col("__of"), "left")
    matched = joined.withColumn("__matches", F.when(
        F.col("__pattern").isNotNull(), F.regexp_extract_all(t, F.col("__pattern"), F.lit(0))))
    parted = matched.withColumn("__parts", _parts(t, F.col("__pattern"), "__matches"))
    return replace_columns(parted, {TERM: _spans(F.col("__parts"), TERM)}).drop(
        "__of", "__pattern", "__matches", "__parts")


def listed(*kinds: str) -> Column:
    """``kind:start:end`` of all spans, comma-joined, in the order given."""
    def of(kind: str) -> Column:
        return F.transform(F.col(kind), lambda s: F.concat_ws(
            ":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(F.flatten(F.array(*map(of, kinds))), ",")


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each entity and disclosing term in ``text`` generalised to
    its kind, such as ``[email]``.  Where spans overlap, the text from the first
    start to the last end gives way to the first one's kind."""
    # The row travels in one column, so that none of its own can take the place of a span.
    rows = docs.select(F.struct(*[name(c) for c in docs.columns]).alias("row"), text_of(text).alias("text"))
    found = find_personal_data(rows)

    def of(kind: str) -> Column:
        return F.transform(F.col(kind), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    spans = F.sort_array(F.flatten(F.array(*map(of, (*KINDS, TERM)))))
    end_of_text = F.struct(F.length("text").alias("start"), F.length("text").alias("end"), F.lit("").alias("kind"))
    found = found.withColumn("spans", spans).select("row", "text", F.when(
        F.size("spans") > 0, F.concat("spans", F.array(end_of_text))).alias("spans"), F.when(
        F.size("spans") > 0, _blocks(F.col("text"))).alias("blocks"))

    def put(state: Column, s: Column) -> Column:
        label = F.when(s["kind"] == "", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            s["start"] >= state["at"], F.concat(state["out"], F.array(_cut(F.col("blocks"), state["at"], s["start"]), label)))
            .otherwise(state["out"]).alias("out"))

    none = F.array().cast("array<string>")
    masked = F.when(F.col("spans").isNotNull(), F.array_join(_scan(F.col("spans"), F.lit(0), none, put), ""))
    return found.withColumn("masked", masked).select(*[
        F.coalesce(F.col("masked"), F.col("row")[c]).alias(c) if c == text else F.col("row")[c].alias(c)
        for c in docs.columns])
