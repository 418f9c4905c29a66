"""Periodic runs: stretches of text in which a phrase is repeated over and over.

Words are appended in portions.  Every completed block of ``b`` words (8, 16, 32, ...)
is a catcher for squares whose half is ``b`` to ``2 * b - 1`` words long: it notices
when its words come again at such a distance.  The suffixes there are compared on, word
by word, as long as they agree, which merges neighbouring squares into one run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from postpulse.llm.word_windows import joined, window_hashes

#: Words of the smallest catcher; runs are found from three times its length on.
SMALLEST = 8
#: A run has at least this many words, and three times its period.
SHORTEST_RUN = 3 * SMALLEST
PORTION = 1 << 16

RUNS = "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string"


def agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many first words of two sequences are equal."""
    size, at, step = min(len(left), len(right)), 0, 64
    while at < size:
        differ = left[at : min(at + step, size)] != right[at : min(at + step, size)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return size


class SquareCatchers:
    """The runs of a sequence of word numbers that grows at its end.

    ``stretches`` has, for a period and the first word of a stretch, the place at which
    words stop being equal to those one period later.
    """

    def __init__(self):
        self.words = np.zeros(0, np.uint64)
        self.windows: list[np.ndarray] = []
        self.stretches: dict[tuple[int, int], int] = {}

    def append(self, words: np.ndarray) -> None:
        old, self.words = len(self.words), np.concatenate([self.words, words.astype(np.uint64)])
        for (period, start), end in self.stretches.items():
            if end + period == old:  # still agreed with the last word
                self.stretches[period, start] = end + agreeing(self.words[end:], self.words[end + period :])
        size, level = SMALLEST, 0
        while 2 * size <= len(self.words):
            first = self.hash_windows(level, size)
            self.catch(size, first)
            size, level = 2 * size, level + 1

    def hash_windows(self, level: int, size: int) -> int:
        """Hash the windows of one size that the new words complete; returns the first of them."""
        if level == len(self.windows):
            self.windows.append(np.zeros(0, np.uint64))
        done = len(self.windows[level])
        if level:
            half = self.windows[level - 1][done:]
            new = joined(half[: len(half) - size // 2], half[size // 2 :])
        else:
            new = window_hashes(self.words[done:], size)
        self.windows[level] = np.concatenate([self.windows[level], new])
        return done

    def catch(self, size: int, first: int) -> None:
        """Let the catchers of one size see the windows from ``first`` on."""
        windows = self.windows[size.bit_length() - SMALLEST.bit_length()]
        places = np.arange(first, len(windows))
        for blocks_back in (0, 1) if size == SMALLEST else (1,):
            blocks = (places // size - blocks_back) * size
            met = (blocks >= 0) & (blocks < places)
            met[met] = windows[blocks[met]] == windows[places[met]]
            if met.any():
                self.follow(size, blocks[met], (places - blocks)[met])

    def follow(self, size: int, blocks: np.ndarray, periods: np.ndarray) -> None:
        """Compare on from the blocks that came again, once for each stretch."""
        for (period, start), end in self.stretches.items():
            # Within a stretch, its period and the multiples of it say nothing new.
            new = (blocks < start) | (blocks + periods + size > end + period) | (periods % period != 0)
            blocks, periods = blocks[new], periods[new]
            if not len(blocks):
                return
        order = np.lexsort((blocks, periods))
        blocks, periods = blocks[order].tolist(), periods[order].tolist()
        reached = (0, 0)
        for block, period in zip(blocks, periods):
            if reached[0] == period and block < reached[1]:
                continue
            end = block + agreeing(self.words[block:], self.words[block + period :])
            start = block - agreeing(self.words[:block][::-1], self.words[: block + period][::-1])
            self.stretches[period, start] = end
            reached = (period, end)

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of every run that no neighbouring word extends."""
        periods: dict[tuple[int, int], int] = {}
        for (period, start), end in sorted(self.stretches.items()):
            length = end + period - start
            if length >= max(SHORTEST_RUN, 3 * period):
                periods.setdefault((start, length), period)
        return sorted((start, length, period) for (start, length), period in periods.items())


def find_runs(words: np.ndarray, portion: int = PORTION) -> list[tuple[int, int, int]]:
    catchers = SquareCatchers()
    for start in range(0, len(words), portion):
        catchers.append(words[start : start + portion])
    return catchers.runs()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and keep only one period of each.

    Words are what ASCII white space separates.  A run is a stretch of at least 24 words
    and three periods that no neighbouring word continues, given by its first word (from
    0), its length and its smallest period in words.  Returns one row per row of ``docs``:
    ``doc_id``, ``runs`` by start and period, and ``text``, the words left, joined by single
    spaces.  Null and empty texts have no runs and an empty ``text``.  Other columns are
    left out.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number: defaultdict[bytes, int] = defaultdict(count().__next__)
            found = [collapse((text or "").encode().split(), number) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "runs": [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs, _ in found],
                "text": [text for _, text in found],
            })

    return docs.select("doc_id", "text").mapInPandas(search, RUNS)


def collapse(words: list[bytes], number: defaultdict[bytes, int]) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text and its words without all but the first period of each."""
    runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    return runs, b" ".join(kept(words, runs)).decode()


def kept(words: list[bytes], runs: Iterable[tuple[int, int, int]]) -> Iterable[bytes]:
    if not runs:
        return words
    repeated = np.zeros(len(words), bool)
    for start, length, period in runs:
        repeated[start + period : start + length] = True
    return [words[n] for n in np.flatnonzero(~repeated)]
