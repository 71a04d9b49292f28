"""Line deduplication with a log-template tree.

Lines are sorted into leaves by their number of tokens and their first three tokens, with digits
masked. A template's fixed tokens occur in more documents than the values of its fields. So each line is
tried with its rarer tokens as fields, a few more each time, and lines that then agree are a cluster. Lines
whose template occurs in enough documents are dropped from all of them, whatever else is in the leaf.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursa.llm.corpus import ROW, numbered, on_file, read_table, stored, without

#: White space within a line that isn't a single space.
ODD_SPACE = r"\x20*[\x09\x0B-\x0D][\x20\x09\x0B-\x0D]*|\x20{2,}"
LEADING_TOKENS = 3
MIN_DOCUMENTS = 10
#: Least share of fixed tokens in a template.
MIN_FIXED = 0.75
#: Leaves with recurring lines, and frequent tokens, are broadcast up to this number and joined by a shuffle beyond it.
MAX_BROADCAST_LEAVES = 100_000
RESULT = ["text", "n_lines", "n_dropped"]


def _lines(docs: DataFrame) -> DataFrame:
    """(_row, line, form, leaf) of all lines but blank ones; a form is a line's tokens with masked digits.

    Lines of up to three tokens have a leaf for each form. Those of masked digits alone are left out, because
    different numbers are no recurring line.

    Whole texts are masked before they are split, so that every line is masked once.
    """
    masked = F.regexp_replace(F.regexp_replace("text", ODD_SPACE, " "), "[0-9]+", "#")
    lines = docs.select(ROW, F.posexplode(F.split(masked, "\n")).alias("line", "_text")).select(ROW, "line", F.trim("_text").alias("form"))
    tokens = F.length("form") - F.length(F.replace("form", F.lit(" "), F.lit(""))) + 1
    leaf = F.xxhash64(tokens, F.substring_index("form", " ", LEADING_TOKENS))
    return lines.where((tokens > LEADING_TOKENS) | F.col("form").rlike("[^# ]")).withColumn("leaf", leaf)


def recurring_forms(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(leaf, form) of the lines whose template occurs in at least ``min_documents`` documents."""
    by_document = stored(lines.select("leaf", "form", ROW).distinct())
    forms = stored(by_document.groupBy("leaf", "form").agg(F.count(F.lit(1)).alias("documents")))
    number = F.xxhash64("form").alias("number")  # the form itself would be copied for each of its tokens
    words = F.split("form", " ")
    tokens = forms.select("leaf", number, "documents", F.size(words).alias("size"), F.posexplode(words).alias("at", "token"))
    tokens = tokens.where(F.col("at") >= LEADING_TOKENS - 1)  # all lines of a leaf share the tokens before
    frequent = tokens.groupBy("leaf", "at", "token").agg(F.sum("documents").alias("seen"))
    frequent = stored(frequent.where(F.col("seen") >= min_documents))
    small = frequent.count() <= MAX_BROADCAST_LEAVES
    known = tokens.join(F.broadcast(frequent) if small else frequent, ["leaf", "at", "token"])
    known = known.select("leaf", "number", "size", "seen", F.xxhash64("at", "token").alias("token"))
    as_frequent = Window.partitionBy("leaf", "number").orderBy(F.desc("seen")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fixed, template = F.count(F.lit(1)).over(as_frequent), F.sum(F.col("token").bitwiseAND(F.lit((1 << 40) - 1))).over(as_frequent)
    general = known.select("leaf", "number", "size", fixed.alias("fixed"), template.alias("template"))
    general = general.where(F.col("fixed") + LEADING_TOKENS - 1 >= MIN_FIXED * F.col("size"))
    general = stored(general.select("leaf", "number", "template").distinct())
    documents = by_document.select("leaf", number, ROW).join(general, ["leaf", "number"]).select("leaf", "template", ROW).distinct()
    common = documents.groupBy("leaf", "template").count().where(F.col("count") >= min_documents)
    recurring = general.join(common, ["leaf", "template"], "left_semi").select("leaf", "number")
    varied = forms.select("leaf", "form", number).join(recurring, ["leaf", "number"], "left_semi").select("leaf", "form")
    return varied.union(forms.where(F.col("documents") >= min_documents).select("leaf", "form")).distinct()


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    Every occurrence goes, so copies of whole documents should be removed first. Blank lines
    and lines of up to three numbers stay. A null text stays null with no lines. Result columns replace input columns of
    the same name.
    """
    docs = on_file(docs)
    lines = _lines(numbered(docs.select("text")))
    leaves = lines.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.min(ROW).alias("a"), F.max(ROW).alias("b"))
    leaves = stored(leaves.where((F.col("n") >= min_documents) & (F.col("a") != F.col("b"))).select("leaf"))
    small = leaves.count() <= MAX_BROADCAST_LEAVES
    lines = stored(lines.join(F.broadcast(leaves) if small else leaves, "leaf", "left_semi"))
    dropped = lines.join(recurring_forms(lines, min_documents), ["leaf", "form"], "left_semi").groupBy(ROW).agg(F.collect_list("line").alias("_drop"))
    rest = F.filter(F.split("text", "\n"), lambda _, at: F.col("_drop").isNull() | ~F.array_contains("_drop", at))
    return numbered(docs).join(dropped, ROW, "left").select(
        *without(docs, [*RESULT, ROW]),
        F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
