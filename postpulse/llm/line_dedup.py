"""Boilerplate lines found through a tree of line templates.

Lines with as many tokens and the same leading tokens share a leaf.  Within a leaf
the tokens that recur at their place are kept and the others become variable
fields; what results is the line's template.  Lines whose template recurs in many
documents are dropped.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.staging import stage

#: Different texts that must share a template before its lines count as boilerplate.
MIN_DOCUMENTS = 10
#: Leading tokens that lines of one leaf share.
DEPTH = 3
#: Share of a template's tokens after the leading ones that must be fixed.
MIN_FIXED = 0.5

FIELD = "<*>"
DOC = ["doc_id", "text_hash"]


def tokens(line: Column) -> Column:
    """Tokens between white space, each run of digits written as 0."""
    return F.split(F.trim(F.regexp_replace(F.regexp_replace(line, r"[0-9]+", "0"), r"\s+", " ")), " ")


def with_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_hash", F.xxhash64("text"))


def template_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Every line with words: its document, place, tokens and leaf."""
    lines = docs.select(*DOC, F.posexplode(F.split("text", "\n")).alias("at", "line"))
    worded = lines.where(F.col("line").rlike(r"\S"))
    worded = worded.select(*DOC, "at", tokens(F.col("line")).alias("tokens"))
    return worded.withColumn("leaf", F.xxhash64(F.size("tokens"), F.slice("tokens", 1, depth)))


def recurring(rows: DataFrame, keys: list[str], min_documents: int) -> DataFrame:
    """The keys that occur in enough different texts, with their number."""
    counts = rows.select(*keys, "text_hash").distinct().groupBy(*keys).agg(F.count("*").alias("documents"))
    return counts.where(F.col("documents") >= min_documents)


def boilerplate_lines(docs: DataFrame, min_documents: int, depth: int, min_fixed: float) -> DataFrame:
    """Every line whose template recurs: ``doc_id, text_hash, at``."""
    lines = template_lines(docs, depth)
    leaves = stage(recurring(lines, ["leaf"], min_documents).select("leaf"), "line-leaves")
    found = stage(
        lines.join(leaves, "leaf").withColumn("line", F.xxhash64("tokens")), "line-candidates"
    )

    distinct = found.select("leaf", "line", "text_hash", "tokens").dropDuplicates(["leaf", "line", "text_hash"])
    distinct = distinct.groupBy("leaf", "line").agg(F.count("*").alias("documents"), F.first("tokens").alias("tokens"))
    fields = distinct.select("leaf", "line", "documents", F.posexplode("tokens").alias("place", "token"))
    place = ["leaf", "place", "token"]
    fixed = fields.groupBy(*place).agg(F.sum("documents").alias("uses")).where(F.col("uses") >= min_documents)
    parsed = (
        fields.join(fixed, place, "left")
        .groupBy("leaf", "line")
        .agg(
            F.sort_array(F.collect_list(F.struct(
                "place", F.when(F.col("uses").isNotNull(), F.col("token")).otherwise(FIELD).alias("token")
            )))["token"].alias("template"),
            F.coalesce(F.avg(F.when(F.col("place") >= depth, F.col("uses").isNotNull().cast("int"))), F.lit(1.0)).alias("fixed"),
        )
        .where(F.col("fixed") >= min_fixed)
        .select("leaf", "line", F.xxhash64("leaf", "template").alias("template"))
    )
    placed = found.select("leaf", "line", *DOC, "at").join(parsed, ["leaf", "line"])
    placed = stage(placed.select(*DOC, "at", "template"), "line-templates")
    return placed.join(recurring(placed, ["template"], min_documents).select("template"), "template").select(*DOC, "at")


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    depth: int = DEPTH,
    min_fixed: float = MIN_FIXED,
) -> DataFrame:
    """Remove boilerplate lines from the texts of ``docs``.

    Returns every row of ``docs`` with all its columns; ``text`` has lost the lines
    whose template occurs in ``min_documents`` different texts.  A last column
    ``lines_dropped`` counts them, unless ``docs`` has a column of that name.  Equal texts count
    once, so the lines of a page that was only copied as a whole stay, for a later removal
    of copies.  Null texts stay null, and lines without words stay.
    """
    rows = with_hash(docs.select("doc_id", "text"))
    dropped = boilerplate_lines(rows, min_documents, depth, min_fixed)
    dropped = dropped.groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
    dropped = dropped.agg(F.collect_set("at").alias("_dropped"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_dropped", i)), "\n")
    boilerplate = F.col("_dropped").isNotNull()
    joined = docs.join(dropped, same, "left")
    others = [F.col(c) for c in docs.columns if c != "text"]
    text = F.when(boilerplate, kept).otherwise(F.col("text")).alias("text")
    count = F.when(boilerplate, F.size("_dropped")).otherwise(0).alias("lines_dropped")
    return joined.select(*others, text, *([] if "lines_dropped" in docs.columns else [count]))
