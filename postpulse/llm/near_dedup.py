"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature has 40 numbers of 16 bits, cut into ten chunks of four.  Two signatures
that differ in at most 19 numbers have a chunk with at most one difference; every
chunk is looked up with each of its numbers left out in turn, which finds all such
pairs.  Those whose whole signatures are close enough are compared on their full
sets of word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.blocked_bloom import in_filter
from postpulse.llm.components import components
from postpulse.llm.decontamination import spread
from postpulse.llm.staging import stage
from postpulse.llm.word_windows import joined, window_hashes, word_hashes
from postpulse.llm.worker_tables import release

SHINGLE = 5
#: Least similarity of linked documents, in percent of the union of their sets.
MIN_PERCENT = 75
CHUNKS, CHUNK = 10, 4
#: Signatures further apart aren't compared in full: at the least similarity 10 of 40
#: numbers differ on average, and more than 25 in fewer than one pair in ten million.
MAX_DISTANCE = 25
#: Documents compared in one task.  Larger groups are compared in several.
BLOCK = 1000

FACTORS = np.random.default_rng(20).integers(1, 2**63, CHUNKS * CHUNK, np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = "doc_id long, n_shingles long, digest long, digest2 long, signature binary"


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Hashes of a text's distinct shingles, ascending.

    Words are runs of characters other than ASCII white space, A-Z lower-cased; a
    text of fewer than ``size`` words is one shingle, one without words has none.
    """
    words = word_hashes((text or "").encode().lower().split())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def signature(found: np.ndarray) -> np.ndarray:
    """The top 16 bits of the set's lowest hash under each of 40 hash functions."""
    return np.array([(found * factor).min() >> np.uint64(48) for factor in FACTORS], np.uint16)


def lookup_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of signatures, one row each: every chunk without each of its numbers."""
    chunks = signatures.astype(np.uint64).reshape(-1, CHUNKS, CHUNK)
    keys = []
    for left_out in range(CHUNK):
        a, b, c = (chunks[:, :, i] for i in range(CHUNK) if i != left_out)
        place = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out)
        keys.append(joined(a << np.uint64(32) | b << np.uint64(16) | c, place))
    return np.concatenate(keys, axis=1).view(np.int64)


def near_any(signatures: np.ndarray, most: int = MAX_DISTANCE) -> np.ndarray:
    """Which signatures have another one of the group within ``most`` differences."""
    equal = np.zeros((len(signatures),) * 2, np.int8)
    for column in signatures.T:
        equal += column[:, None] == column
    np.fill_diagonal(equal, 0)
    return (equal >= signatures.shape[1] - most).any(axis=1)


def sketches(docs: DataFrame) -> DataFrame:
    """Set size, digest of the set and signature of every row."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text)
                sums = [int(joined(found, found * f).sum(dtype=np.uint64).view(np.int64)) for f in FACTORS[:2]]
                rows.append((doc_id, len(found), *sums, signature(found).tobytes() if len(found) else None))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SKETCH.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(sketch, SKETCH)


def linked(ids: np.ndarray, sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links that join all documents of a group which are similar, directly or in steps.

    Every document is compared with all others through the shingles it shares with
    them; links between documents already joined are left out.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owners = np.repeat(np.arange(len(sets)), sizes)[order]
    first = np.searchsorted(column[order], np.arange(column.max() + 2))
    group, found = np.arange(len(sets)), []
    for n in range(len(sets)):
        own = column[ends[n] - sizes[n] : ends[n]]
        shared = np.bincount(owners[spread(first[own], first[own + 1] - first[own])], minlength=len(sets))
        similar = 100 * shared >= min_percent * (sizes + sizes[n] - shared)
        joins = np.unique(group[similar])
        for other in joins[joins != group[n]]:
            near = np.flatnonzero(similar & (group == other))[0]
            found.append((int(ids[n]), int(ids[near])))
            group[group == other] = group[n]
    return found


def looked_up(single: DataFrame) -> DataFrame:
    """``key, doc_id`` for every key of every signature."""

    def spell_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = lookup_keys(np.frombuffer(b"".join(batch["signature"]), np.uint16).reshape(len(batch), -1))
            yield pd.DataFrame({"key": keys.ravel(), "doc_id": np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])})

    return single.select("doc_id", "signature").mapInPandas(spell_out, "key long, doc_id long")


def gathered(tiles: DataFrame, *columns: str) -> DataFrame:
    """One row for each tile, with its documents' columns as arrays; a tile's size is bounded."""
    members = tiles.groupBy("hub", "tile").agg(F.collect_list(F.struct(*columns)).alias("members"))
    return members.select("hub", "tile", *(F.col("members")[c].alias(c) for c in columns))


def compare(tiles: DataFrame, single: DataFrame, docs: DataFrame) -> DataFrame:
    """Links within every tile (``hub, tile, doc_id``), confirmed on full sets.

    Texts are fetched only for documents with a close signature in their tile.  A
    Bloom filter of these keeps most other texts out of the join.
    """

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for r in batch.itertuples():
                near = near_any(np.frombuffer(b"".join(r.signature), np.uint16).reshape(len(r.signature), -1))
                parts += [(r.hub, r.tile, doc) for doc in r.doc_id[near]]
            yield pd.DataFrame(parts, columns=["hub", "tile", "doc_id"], dtype=np.int64)

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for ids, texts in zip(batch["doc_id"], batch["text"]):
                sets = [shingles(text) for text in texts]
                worded = [n for n, own in enumerate(sets) if len(own)]
                found += linked(ids[worded], [sets[n] for n in worded]) if worded else []
            yield pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    signed = tiles.join(single.select("doc_id", "signature"), "doc_id")
    near = gathered(signed, "doc_id", "signature").where(F.size("doc_id") > 1)
    near = stage(near.mapInPandas(choose, "hub long, tile int, doc_id long"), "near-tiles")
    texts = docs.select("doc_id", "text").where(in_filter(F.col("doc_id"), near.select("doc_id").distinct()))
    return gathered(near.join(texts, "doc_id"), "doc_id", "text").mapInPandas(confirm, "a long, b long")


def near_duplicate_links(single: DataFrame, docs: DataFrame) -> DataFrame:
    """Links that join all near duplicates among documents with different sets.

    All documents with a common key also share its smallest document, the hub, so
    comparing the documents of each hub covers all pairs.  Groups of more than
    ``BLOCK`` documents are compared in blocks, each with the hub; what is not
    joined with the largest part of its group then meets every block.
    """
    keys = stage(looked_up(single), "near-keys")
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    hubs = stage(hubs.select("key", "hub"), "near-hubs")
    members = stage(keys.join(hubs, "key").select("hub", "doc_id").distinct(), "near-groups")
    sizes = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "hub")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.when(F.col("doc_id") == F.col("hub"), everywhere).otherwise(F.array(block))
    links = stage(compare(placed.select("hub", "doc_id", F.explode(own).alias("tile")), single, docs), "near-links")

    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    parts = components(links).withColumnRenamed("node", "doc_id")
    large = stage(large.join(parts, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "near-large")
    counts = large.groupBy("hub", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("hub").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.sum("n").alias("all"), F.max("n").alias("n"))
    packs = F.ceil((F.col("all") - F.col("n")) / BLOCK).cast("int")
    large = large.join(main.select("hub", "main", packs.alias("packs")), "hub").where("packs > 0")
    pack = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("packs")).cast("int")
    rest = large.where("component <> main").select("hub", "doc_id", F.explode(F.transform(everywhere, lambda b: b * F.col("packs") + pack)).alias("tile"))
    each = F.transform(F.sequence(F.lit(0), F.col("packs") - 1), lambda p: block * F.col("packs") + p)
    met = large.select("hub", "doc_id", F.explode(each).alias("tile")).unionByName(rest).distinct()
    return links.unionByName(stage(compare(met, single, docs), "near-links"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near duplicates that every row of ``docs`` belongs to.

    Two documents are linked if their sets of shingles have at least 75 % of their
    union in common.  Returns for every row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept``
    (whether that is the row's own).  Documents with equal sets are one until the
    end, however many there are.  Texts without words are linked with nothing.  Rows
    without ``doc_id`` take no part: they are kept, with a null ``component_id``.
    Other columns are left out.
    """
    rows = stage(sketches(docs), "near-sketches")
    worded = rows.where("doc_id is not null and n_shingles > 0")
    same = ["n_shingles", "digest", "digest2"]
    single = stage(worded.groupBy(*same).agg(F.min(F.struct("doc_id", "signature")).alias("first")).select(*same, "first.*"), "near-single")
    parts = components(near_duplicate_links(single, docs))
    named = single.select(*same, F.col("doc_id").alias("node")).join(parts, "node", "left")
    named = stage(named.select(*same, F.coalesce("component", "node").alias("component_id")), "near-components")
    own = F.coalesce("component_id", "doc_id")
    found = rows.drop("signature").join(named, same, "left")
    own = F.when(F.col("doc_id").isNotNull(), own)
    return found.select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, all columns kept."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
