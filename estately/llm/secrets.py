"""Secret scan with corpus-wide ownership frequency.

Credentials are found by pattern, and every candidate value is then looked up in the corpus:
a value that several owners publish is a copied example, one that a single owner or two
publish looks live. Opaque strings without a telling name, which would be mostly noise, are
reported only if they are that rare. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.llm.components import saved
from estately.sources.tables import read_table

#: Kinds in order, each with its pattern, the group that holds the value, and the value's least length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "opaque": (r"[A-Za-z0-9+/_-]{24,}", 0, 24),
}
KINDS = list(PATTERNS)
#: A value that at least so many owners have is an example that people copy.
EXAMPLE_OWNERS = 3
MASK = "[secret removed]"


def _matches(text: Column, kind: str) -> Column:
    """Spans of one pattern in code points, leftmost first and without overlap, with their values' hashes."""
    pattern, group, least = PATTERNS[kind]
    expression = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, expression, F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, expression, F.lit(group)).alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:bigint>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        F.xxhash64(part["value"]).alias("value"))
        wanted = F.length(part["value"]) >= least
        if kind == "opaque":  # random strings mix all three; words and numbers don't
            wanted &= part["value"].rlike("[a-z]") & part["value"].rlike("[A-Z]") & part["value"].rlike("[0-9]")
        return F.struct(end.alias("at"), F.when(F.coalesce(wanted, F.lit(False)), F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda state: state["spans"])).otherwise(none)


def scan_secrets(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source") -> DataFrame:
    """Credentials in whole texts, and whether each looks live.

    Returns one row per input row: ``id_col``, ``text_hash`` and ``secrets``, an array of
    structs ordered by start and then kind: ``start`` and ``end`` (code points, end exclusive),
    ``kind``, ``n_owners`` and ``n_documents`` that have the value, and ``live`` (fewer than
    EXAMPLE_OWNERS owners). Kind ``opaque`` is listed only if live and apart from all others.
    Null and empty texts have none. Rows without an owner count as one owner more.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    given = docs.select(F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"),
                        F.col(text_col).cast("string").alias("text"))
    known = F.concat(*(_matches(text, k) for k in KINDS if k != "opaque"))
    found = (given.select("id", "owner", F.xxhash64("text").alias("text_hash"), known.alias("known"),
                          _matches(text, "opaque").alias("opaque"))
             .withColumn("apart", F.filter("opaque", lambda o: ~F.exists(
                 "known", lambda k: (k["start"] < o["end"]) & (o["start"] < k["end"]))))
             .select("id", "owner", "text_hash", F.array_sort(F.concat("known", "apart")).alias("spans")))
    found = saved(spark, found.withColumn("key", F.xxhash64("id", "text_hash")))

    spans = found.where(F.size("spans") > 0).dropDuplicates(["key"]).select("key", "owner", F.explode("spans").alias("s"))
    # saved, so that Spark can split the join below where a value is copied very often
    owners = saved(spark, spans.select(F.col("s.value").alias("value"), "owner", "key").distinct()
                   .groupBy("value", "owner").agg(F.count("*").alias("n"))
                   .groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_documents")))
    live = F.col("n_owners") < EXAMPLE_OWNERS
    opaque = F.col("s.rank") == KINDS.index("opaque")
    judged = (spans.select("key", "s", F.col("s.value").alias("value")).join(owners, "value").where(live | ~opaque)
              .groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
                  "s.start", "s.rank", "s.end", "n_owners", "n_documents", live.alias("live")))).alias("judged")))
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)
    secrets = F.transform("judged", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), kind(s).alias("kind"), s["n_owners"].alias("n_owners"),
        s["n_documents"].alias("n_documents"), s["live"].alias("live")))
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,n_owners:bigint,n_documents:bigint,live:boolean>>")
    return found.join(judged, "key", "left").select(
        F.col("id").alias(id_col), "text_hash", F.coalesce(secrets, empty).alias("secrets"))


def mask_secrets(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source") -> DataFrame:
    """``docs`` with every live-looking secret in ``text_col`` replaced by MASK; copied examples stay.

    All rows and columns stay; overlapping secrets become one MASK.
    """
    found = (scan_secrets(spark, docs, id_col, text_col, owner_col)
             .select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"),
                     F.filter("secrets", lambda s: s["live"]).alias("_spans"))
             .where(F.size("_spans") > 0).dropDuplicates(["_id", "_hash"]))
    text = F.col(text_col).cast("string")

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] < state["at"], F.struct(
            F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(state["out"], between, F.lit(MASK)).alias("out")))

    masked = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    joined = docs.join(found, docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left")
    return joined.withColumn(text_col, F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(masked)).select(
        *(F.col(c) for c in docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, positions, and how many look live."""
    found = scan_secrets(spark, read_table(spark, tables_dir, "documents"))
    of = lambda test: F.filter("secrets", test)
    count = lambda kind: F.size(of(lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(of(lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"), joined("secrets").alias("spans"),
        F.size(of(lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(of(lambda s: ~s["live"])).cast("long").alias("n_examples"))
