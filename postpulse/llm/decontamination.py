"""Benchmark decontamination with suffix arrays over shards of the corpus.

Every task sorts the suffixes of its documents, shard by shard, and finds all
suffixes of the benchmark items in them by binary search.  The result says
which words of a document repeat benchmark text, from which items, and how long
the longest verbatim match is.  Documents aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.staging import stage

#: Words that count as a match; shorter items must match as a whole.
WINDOW = 10
#: Benchmark words searched at once.  More items are searched in several passes.
BLOCK_WORDS = 2_000_000
#: Corpus words per suffix array.
SHARD_WORDS = 2_000_000

#: A-Z to a-z; other ASCII characters but digits and a-z to spaces.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)

DOCUMENT = (
    "doc_id long, n_words long, hit_spans array<struct<start:int,end:int>>, "
    "item_ids array<long>, longest_match int, longest_match_start int"
)


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(FOLD).split()


class TestSuffixes:
    """The windows of a block of benchmark items, sorted for searching.

    Words are numbered from 1; 0 stands for every word that no item has.
    """

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int):
        self.window = window
        self.vocabulary = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for _, ws in items for w in ws))}
        self.item_ids = [item for item, _ in items]
        rows, lengths, owners, starts = [], [], [], []
        for n, (_, ws) in enumerate(items):
            ids = [self.vocabulary[w] for w in ws]
            size = min(window, len(ids))
            for start in range(len(ids) - size + 1 if ids else 0):
                rows.append(ids[start : start + size] + [0] * (window - size))
                lengths.append(size)
                owners.append(n)
                starts.append(start)
        order = np.array(rows, ">u4").reshape(-1, window)
        keys = suffix_keys(order)
        self.keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        self.lengths = np.array(lengths, np.int64)[first]
        # Items that have window k: those from bounds[k] to bounds[k + 1].
        by_key = np.argsort(inverse, kind="stable")
        self.bounds = np.searchsorted(inverse[by_key], np.arange(len(first) + 1))
        self.owners = np.array(owners, np.int64)[by_key]
        self.starts = np.array(starts, np.int64)[by_key]
        self.shortest = int(self.lengths.min(initial=window))


def suffix_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(rows).view(f"S{4 * rows.shape[1]}").ravel()


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` numbers each, joined."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts - starts, counts)


def suffix_array(ids: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the suffixes in order of their first words, and those words.

    Left out are suffixes that no item can match: those with an unknown word
    before the shortest window's end.
    """
    gaps = np.flatnonzero(ids == 0)
    known = np.diff(np.append(gaps, len(ids)), prepend=-1) - 1  # words before each gap
    lengths = known[known >= tests.shortest]
    ends = np.append(gaps, len(ids))[known >= tests.shortest]
    at = spread(ends - lengths, lengths - tests.shortest + 1)
    padded = np.append(ids, np.zeros(tests.window, ids.dtype))
    rows = np.lib.stride_tricks.sliding_window_view(padded, tests.window)[at].astype(">u4")
    # Past a gap nothing matches; zeros there keep the order of the words before it.
    rows[np.logical_or.accumulate(rows == 0, axis=1)] = 0
    keys = suffix_keys(rows)
    order = np.argsort(keys, kind="stable")
    return at[order], keys[order]


def matches(ids: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Corpus position and window number of every occurrence of a test window."""
    at, keys = suffix_array(ids, tests)
    if not len(at) or not len(tests.keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.searchsorted(keys, tests.keys, "left")
    high = np.searchsorted(keys, tests.keys, "right")
    short = np.flatnonzero(tests.lengths < tests.window)
    if len(short):  # all suffixes that begin with the short item
        last = tests.keys[short].astype(f"S{4 * tests.window}").view("u1").reshape(len(short), -1).copy()
        for row, size in zip(last, tests.lengths[short]):
            row[4 * size :] = 255
        high[short] = np.searchsorted(keys, last.view(keys.dtype).ravel(), "right")
    counts = high - low
    return at[spread(low, counts)], np.repeat(np.arange(len(counts)), counts)


def longest(at: np.ndarray, window: np.ndarray, doc: np.ndarray, tests: TestSuffixes) -> pd.DataFrame:
    """Items met by each document, and the length and place of its longest verbatim match.

    Neighbouring windows of one item at neighbouring places are one longer match.
    """
    counts = np.diff(tests.bounds)[window]
    own = spread(tests.bounds[window], counts)
    at, doc, size = (np.repeat(x, counts) for x in (at, doc, tests.lengths[window]))
    item, diagonal = tests.owners[own], at - tests.starts[own]
    order = np.lexsort((at, diagonal, item, doc))
    at, doc, size, item, diagonal = (x[order] for x in (at, doc, size, item, diagonal))
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(diagonal) != 0) | (np.diff(item) != 0) | (np.diff(doc) != 0)
    first = np.flatnonzero(new)
    runs = np.diff(np.append(first, len(at)))
    return pd.DataFrame({"doc": doc[first], "item": item[first], "words": runs + size[first] - 1, "at": at[first]})


def search_shard(rows: pd.DataFrame, lists: list[list[bytes]], tests: TestSuffixes) -> pd.DataFrame:
    """The rows of one shard with what was found in them, earlier findings kept."""
    sizes = np.array([len(x) for x in lists], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1  # a gap after each document
    ids = np.zeros(int((sizes + 1).sum()), np.uint32)
    number = tests.vocabulary.get
    for start, size, own in zip(starts, sizes, lists):
        ids[start : start + size] = np.fromiter((number(w, 0) for w in own), np.uint32, size)
    at, window = matches(ids, tests)
    doc = np.searchsorted(starts, at, "right") - 1
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + tests.lengths[window], -1)
    found = {}
    for n, own in longest(at, window, doc, tests).groupby("doc"):
        best = own.sort_values(["words", "at"], ascending=[False, True]).iloc[0]
        met = {tests.item_ids[i] for i in own["item"].unique()}
        found[n] = sorted(x for x in met if x is not None), int(best["words"]), int(best["at"] - starts[n])
    out = rows.copy()
    for column in ("hit_spans", "item_ids", "longest_match", "longest_match_start"):
        out[column] = out[column].astype(object)
    for n, (items, length, start) in found.items():
        hit = np.cumsum(edges[starts[n] : starts[n] + sizes[n]]) > 0
        for s in rows["hit_spans"].iloc[n]:
            hit[s["start"] : s["end"]] = True
        turns = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
        spans = [{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)]
        out.iat[n, out.columns.get_loc("hit_spans")] = spans
        out.iat[n, out.columns.get_loc("item_ids")] = sorted({*rows["item_ids"].iloc[n], *items})
        if length > rows["longest_match"].iloc[n]:
            out.iat[n, out.columns.get_loc("longest_match")] = length
            out.iat[n, out.columns.get_loc("longest_match_start")] = start
    out["n_words"] = sizes
    return out


def blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[TestSuffixes]:
    """The items, read one by one, in blocks of bounded size (at least one block)."""
    items, size = [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        own = words(row["text"])
        if items and size + len(own) > block_words:
            yield TestSuffixes(items, window)
            items, size = [], 0
        items.append((row["item_id"], own))
        size += len(own)
    yield TestSuffixes(items, window)


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Mark the words of ``docs`` that repeat benchmark text.

    A match is ``window`` consecutive words of an item, or all words of a shorter
    one, ignoring case and punctuation.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``hit_spans`` (word ranges, end exclusive),
    ``item_ids`` (ascending, null ids left out), ``longest_match`` (words of the
    longest verbatim match, 0 for none) and ``longest_match_start``.  Null texts
    and texts without words have no hits; items without words match nothing.
    Other columns are left out.

    The items of one block are broadcast: at most ``block_words`` words and one
    item more.  Each further block is another pass over the documents.
    """
    spark = docs.sparkSession
    frame = docs.select("doc_id", "text").withColumns({
        "n_words": F.lit(0).cast("long"),
        "hit_spans": F.array().cast("array<struct<start:int,end:int>>"),
        "item_ids": F.array().cast("array<long>"),
        "longest_match": F.lit(0),
        "longest_match_start": F.lit(None).cast("int"),
    })
    waiting = blocks(benchmark, window, block_words)
    block = next(waiting)
    while following := next(waiting, None):
        frame = stage(search(frame, spark.sparkContext.broadcast(block), f"{DOCUMENT}, text string"), "benchmark-matches")
        block = following
    return search(frame, spark.sparkContext.broadcast(block), DOCUMENT)


def search(frame: DataFrame, tests, schema: str) -> DataFrame:
    """One pass over the documents for the items of one block."""

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, lists, size = 0, [], 0
            for n, text in enumerate(batch["text"], 1):
                lists.append(words(text))
                size += len(lists[-1])
                if size >= SHARD_WORDS or n == len(batch):
                    found = search_shard(batch.iloc[first:n], lists, tests.value)
                    yield found if "text string" in schema else found.drop(columns="text")
                    first, lists, size = n, [], 0

    return frame.mapInPandas(shards, schema)


def match_summary(found: DataFrame) -> DataFrame:
    """Hit words and items per document, without texts and places."""
    hits = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
        "longest_match",
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` without any benchmark match, all columns kept.

    Rows with a null ``doc_id`` are judged together: one match removes them all.
    """
    found = find_benchmark_text(docs, benchmark, window).where(F.size("hit_spans") > 0)
    affected = found.select(F.col("doc_id").alias("_affected")).distinct()
    return docs.join(affected, docs["doc_id"].eqNullSafe(affected["_affected"]), "left_anti")
