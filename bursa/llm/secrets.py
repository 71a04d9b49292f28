"""Secret scan: candidates by pattern, judged by how many owners share them across the corpus.

A credential from a manual or a template turns up with many owners. One that stays with an owner or
two looks live. Assignments, access keys and long hexadecimal strings are always reported; other random-looking
strings only if they are owner-specific.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursa.llm.corpus import ROW, numbered, on_file, read_table, stored

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans with the same start are listed. The last one depends on ownership.
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}",
}
KINDS = list(PATTERNS)
MIN_ASSIGNED = 6
#: A value found with at least this many owners is a copied example.
EXAMPLE_OWNERS = 3


def _matches(text: Column, kind: int) -> Column:
    """Each match of a kind with everything since the match before it, so that lengths give positions."""
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{PATTERNS[KINDS[kind]]})"), F.lit(0))
    return F.transform(pieces, lambda piece, at: F.struct(F.lit(kind).alias("kind"), at.alias("at"), piece.alias("piece")))


def candidate_spans(docs: DataFrame) -> DataFrame:
    """(_row, owner, repository, kind, start, end, value): non-overlapping matches of each kind, in code points."""
    text = F.coalesce("text", F.lit(""))
    found = numbered(docs).select(ROW, "owner", "repository", F.explode(F.concat(*[_matches(text, k) for k in range(len(KINDS))])).alias("_m"))
    found = found.select(ROW, "owner", "repository", "_m.*")
    match = F.lit("")
    for kind, pattern in enumerate(PATTERNS.values()):
        match = F.when(F.col("kind") == kind, F.regexp_extract("piece", rf"(?:{pattern})\z", 0)).otherwise(match)
    found = found.select(ROW, "owner", "repository", "kind", "at", F.length("piece").alias("_length"), match.alias("match"))
    end = F.sum("_length").over(Window.partitionBy(ROW, "kind").orderBy("at"))
    value = F.when(F.col("kind") == 0, F.regexp_extract("match", rf"^{ASSIGNED}\z", 1)).otherwise(F.col("match"))
    spans = found.withColumn("end", end).withColumn("start", F.col("end") - F.length("match")).withColumn("value", value)
    return spans.where((F.col("kind") != 0) | (F.length("value") >= MIN_ASSIGNED)).select(ROW, "owner", "repository", "kind", "start", "end", "value")


def ownership(spans: DataFrame) -> DataFrame:
    """(secret, repositories, owners): in how many distinct places each candidate's hash occurs."""
    by_place = spans.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = by_place.groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))


def _listed(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """(_row, doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_examples) for every row of ``docs``.

    ``spans`` lists kind:start:end by start; ``base_sha256`` is the hash of that list without the
    ``random`` kind. ``n_live`` counts spans whose value has fewer than three owners, ``n_examples`` the
    others. A null owner is an owner of its own. A null or empty text has no spans.
    """
    docs = on_file(docs)
    spans = candidate_spans(docs.select(F.col(owner).alias("owner"), F.col(repository).alias("repository"), "text"))
    spans = stored(spans.withColumn("secret", F.sha2("value", 256)).drop("value"))
    judged = spans.join(ownership(spans).where(F.col("owners") >= EXAMPLE_OWNERS).select("secret", F.lit(True).alias("_example")), "secret", "left")
    judged = judged.withColumn("example", F.col("_example").isNotNull())

    base = F.col("kind") < len(KINDS) - 1
    by_start = Window.partitionBy(ROW).orderBy("start", "kind")
    before = F.max(F.when(base, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(base, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    shown = judged.withColumn("_apart", apart).where(base | (F.col("_apart") & ~F.col("example")))

    count = lambda condition: F.count(F.when(condition, 1))
    found = shown.groupBy(ROW).agg(
        *[count(F.col("kind") == k).alias(f"n_{name}") for k, name in enumerate(KINDS[:-1])],
        count(~F.col("example")).alias("n_live"),
        count(F.col("example")).alias("n_examples"),
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("_spans"),
    )
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    rows = numbered(docs.select(F.col("doc_id"))).join(found, ROW, "left").withColumn("_spans", F.coalesce("_spans", none))
    counts = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in found.columns if c.startswith("n_")}
    return rows.select(
        ROW, "doc_id", *[counts.pop(f"n_{name}") for name in KINDS[:-1]],
        F.sha2(_listed(F.filter("_spans", lambda s: s["kind"] < len(KINDS) - 1)), 256).alias("base_sha256"),
        _listed(F.col("_spans")).alias("spans"), *counts.values(),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with a source as owner and a document as repository."""
    return scan_secrets(read_table(spark, tables_dir, "documents")).drop(ROW)
