"""Exact removal of passages that occur more than once in a corpus.

Windows are looked up at growing lengths.  Those that repeat at one length are
extended to twice that length, the others are out, until the full length is reached
or no candidate survives.  Below the full length only one short window stands for
each candidate, the one with the lowest hash, so a fraction of the text is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.staging import stage
from postpulse.llm.word_windows import sliding, window_hashes, word_hashes

WINDOW = 35
#: Length of the first windows looked up.
FIRST_LENGTH = 18

SIGHTINGS = "hash long, doc long, uses int"
RESULT = "doc_id long, text string, n_words long, n_removed long"


def lengths(window: int, first: int) -> list[int]:
    """``first``, twice that and so on, up to ``window``."""
    found = [min(first, window)]
    while found[-1] < window:
        found.append(min(2 * found[-1], window))
    return found


def alive(hashes: np.ndarray, lookups: int, repeated: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Lowest hash within each candidate, and whether it repeats somewhere.

    ``lookups`` is the number of short windows in a candidate.
    """
    lowest = sliding(hashes, lookups, np.minimum)
    return lowest, np.ones(len(lowest), bool) if repeated is None else np.isin(lowest, repeated)


def stand_ins(words: np.ndarray, window: int, length: int, before: int | None, repeated) -> np.ndarray:
    """Hashes of the windows of ``length`` that stand for the surviving candidates, one for each place."""
    if len(words) < window:
        return words[:0]
    survives = np.ones(len(words) - window + 1, bool)
    if before is not None:
        survives = alive(window_hashes(words, before), window - before + 1, repeated)[1]
    hashes = window_hashes(words, length)
    lookups = window - length + 1
    lowest = np.where(survives, sliding(hashes, lookups, np.minimum), np.uint64(0))
    edge = np.zeros(lookups - 1, np.uint64)
    reached = sliding(np.concatenate((edge, lowest, edge)), lookups, np.maximum)
    return hashes[reached == hashes]


def repeated_windows(docs: DataFrame, window: int, length: int, before: int | None) -> DataFrame:
    """Per document the hashes of its stand-ins that occur twice or more: ``doc, repeated``."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, text, known in zip(batch["doc"], batch["text"], batch["repeated"]):
                words = word_hashes((text or "").encode().split())
                known = None if before is None else np.asarray(known, np.int64).view(np.uint64)
                hashes, uses = np.unique(stand_ins(words, window, length, before, known), return_counts=True)
                parts.append((hashes.view(np.int64), np.full(len(hashes), doc), uses))
            if parts:
                found, own, uses = map(np.concatenate, zip(*parts))
                yield pd.DataFrame({"hash": found, "doc": own, "uses": uses.astype(np.int32)})

    seen = stage(docs.mapInPandas(look, SIGHTINGS), f"windows-{length}")
    twice = seen.groupBy("hash").agg(F.sum("uses").alias("uses")).where("uses > 1").select("hash")
    twice = stage(twice, f"repeated-{length}")
    return stage(seen.join(twice, "hash").groupBy("doc").agg(F.collect_set("hash").alias("repeated")), f"survivors-{length}")


def remove_repeats(docs: DataFrame, window: int = WINDOW, first_length: int = FIRST_LENGTH) -> DataFrame:
    """Remove every word covered by a window that occurs more than once.

    A window is ``window`` consecutive words of one document (runs of characters
    other than ASCII white space); all its occurrences go, in one document or in
    several, and windows are judged on the texts as given.  Returns for every row of
    ``docs``: ``doc_id``, ``text`` (the kept words joined by spaces), ``n_words`` and
    ``n_removed``.  Null and empty texts have no words; shorter texts lose nothing;
    a repeated row repeats all its windows.  Other columns are left out.

    Windows are compared by 64-bit hashes.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    current, before = rows.withColumn("repeated", F.lit(None).cast("array<long>")), None
    for length in lengths(window, first_length):
        found = repeated_windows(current, window, length, before)
        current, before = rows.join(found, "doc"), length
        if found.isEmpty():
            break

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, known in zip(batch["doc_id"], batch["text"], batch["repeated"]):
                words = (text or "").encode().split()
                size = len(words)
                if known is not None and size >= window:
                    hashes = window_hashes(word_hashes(words), window)
                    at = np.flatnonzero(np.isin(hashes, np.asarray(known, np.int64).view(np.uint64)))
                    edges = np.zeros(size + 1, np.int64)
                    edges[at] += 1
                    edges[at + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                out.append((doc_id, b" ".join(words).decode(), size, size - len(words)))
            frame = pd.DataFrame(out, columns=["doc_id", "text", "n_words", "n_removed"])
            yield frame.astype({"doc_id": "Int64"})

    return rows.join(found, "doc", "left").select("doc_id", "text", "repeated").mapInPandas(cut, RESULT)
