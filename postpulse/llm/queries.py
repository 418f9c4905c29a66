"""The corpus operators over the tables of a data folder.

Each function takes ``(spark, data_dir)``; ``data_dir`` holds ``documents``,
``labels``, ``benchmark``, ``embeddings`` and ``pages`` as Parquet.  Texts and spans
are reduced to counts and digests here; the operators return them in full.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    bpe, decontamination, line_dedup, near_dedup, periodic_runs, secret_scan, substring_dedup, toxicity, url_rules,
    vector_search, whitening,
)

TOXIC_FROM = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
NEIGHBOURS = 5
#: Every so many vectors one is a query.
QUERY_STEP = 50

URL_RULES = """
SELECT * FROM VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def rank_file() -> str:
    """The multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{RANK_FILE}"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every 50th vector, by exact integer inner product."""
    vectors = table(spark, data_dir, "embeddings").where(vector_search.usable(F.col("embedding")))
    vectors = vectors.select("vec_id", vector_search.scaled(F.col("embedding")).alias("numbers"))
    return vector_search.top_k(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors, NEIGHBOURS)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's BPE ids and of the text they decode to."""
    return bpe.token_digests(bpe.tokenize(table(spark, data_dir, "documents"), rank_file()))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.find_benchmark_text(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return decontamination.match_summary(found)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the longest rule that fits it."""
    return url_rules.judge_urls(table(spark, data_dir, "pages"), spark.sql(URL_RULES))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    scores = toxicity.score_toxicity(table(spark, data_dir, "documents"), learned_labels(spark, data_dir))
    return scores.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("neighbours").alias("n_neighbours"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_dedup.drop_recurring_lines(table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur twice."""
    kept = substring_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods, and digests.

    Of runs with as many periods the first counts, then the one with the smaller period.
    """

    def more_periods(a: Column, b: Column) -> Column:
        longer = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(*(F.nullif(F.signum(x), F.lit(0.0)) for x in (longer, a["start"] - b["start"])), F.signum(a["period"] - b["period"])).cast("int")

    runs = periodic_runs.collapse_runs(docs)
    top = F.get(F.array_sort("runs", more_periods), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return runs.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the 16 directions of greatest variance, each scaled to variance 1."""
    vectors = table(spark, data_dir, "embeddings").where(vector_search.usable(F.col("embedding")))
    return whitening.whiten(vectors.select("vec_id", whitening.whole_numbers(F.col("embedding"), 64, 1_000_000).alias("numbers")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the credentials in every document.

    ``spans`` repeats as ``live`` the secret parts that a single source has, also those
    that no pattern names.
    """
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    named = [kind for kind, _, _ in secret_scan.PATTERNS]
    kinds = F.array(*map(F.lit, [*named, "live"]))

    def places(start: str, kind: Column | None, chosen: Callable[[Column], Column]) -> Column:
        def place(s: Column) -> Column:
            own = s["kind"] if kind is None else kind
            return F.struct(s[start].alias("start"), F.array_position(kinds, own).alias("order"), s["end"].alias("end"), own.alias("kind"))

        return F.transform(F.filter("secrets", chosen), place)

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = places("start", None, lambda s: s["kind"].isin(named))
    live = F.array_distinct(places("secret_start", F.lit("live"), lambda s: s["live"]))
    return found.select(
        "doc_id",
        *map(number, named),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.concat(base, live)).alias("spans"),
    )
