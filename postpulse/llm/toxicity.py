"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over all terms, in
which terms that go with one label weigh more.  The labelled examples lie in an
inverted index whose blocks know the greatest weight of every frequent term, so most
examples are never compared in full.  The examples found vote by their similarity,
which gives a score and its evidence.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from postpulse.llm.decontamination import spread, words
from postpulse.llm.staging import stage
from postpulse.llm.word_windows import word_hashes
from postpulse.llm.worker_tables import release

#: Labelled documents learned from; of more, those with the lowest hash.  A search
#: takes longer with more of them, and clean texts are misjudged with far fewer.
MAX_EXAMPLES = 3_000
#: How surely a term must go with a label (log-likelihood ratio) to be named as evidence.
MIN_ASSOCIATION = 20.0
#: Association that one term in a hundred reaches by chance; what exceeds it adds weight.
CHANCE = 6.63
NEIGHBOURS = 15
#: Weight of the clean vote that every text starts with.
PRIOR = 0.5
BLOCK = 64
#: Texts whose words a worker holds at once.
JUDGED_AT_ONCE = 1000
#: Share of the examples from which on a term is frequent.
FREQUENT = 0.3

EXAMPLES = "doc_id long, toxic int, terms binary, uses binary"
SCORES = "doc_id long, score double, neighbours array<struct<doc_id:long,similarity:double,toxic:int>>, terms array<string>"


def text_terms(texts: Iterable[str | None]) -> tuple[np.ndarray, list[bytes], list[tuple[np.ndarray, np.ndarray]]]:
    """Hashes of all words in some texts and their spelling, and for every text the
    places of its words among them with the number of uses."""
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    rows = []
    for text in texts:
        uses = Counter(words((text or "").lower()))
        at = np.fromiter(map(number.__getitem__, uses), np.int64, len(uses))
        rows.append((at, np.fromiter(uses.values(), np.int64, len(uses))))
    return word_hashes(list(number)), list(number), rows


def places(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each hash stands in ``known``, or -1."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def split_known(at: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Known terms of a text with their uses, and the squared frequencies of its other terms."""
    known = at >= 0
    return at[known], uses[known], float(((1 + np.log(uses[~known])) ** 2).sum())


def association(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """Log-likelihood ratio of a term's presence against the label; 0 for terms of a single example."""
    total = all_toxic + all_clean
    present = toxic + clean

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))

    ratio = 2 * (
        part(toxic, present * all_toxic / total) + part(clean, present * all_clean / total)
        + part(all_toxic - toxic, (total - present) * all_toxic / total)
        + part(all_clean - clean, (total - present) * all_clean / total)
    )
    return np.where(present > 1, np.maximum(ratio, 0.0), 0.0)


def weigh(terms: np.ndarray, uses: np.ndarray, weights: np.ndarray, rest: float = 0.0) -> np.ndarray:
    """TF-IDF weights of one text, of length 1 together with terms that add ``rest`` to the squares."""
    own = (1 + np.log(uses)) * weights[terms]
    return own / max(float(np.sqrt(own @ own + rest)), 1e-12)


class BlockMaxIndex:
    """Exact nearest examples by cosine, without comparing most of them in full.

    ``vectors`` are pairs of term numbers and weights.  Terms have posting lists.  Of
    frequent terms, which weigh little, first only the greatest weight in each block
    of examples counts; similar examples lie together, so it says much about them.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int, block: int = BLOCK):
        leading = [tuple(t[np.argsort(-w, kind="stable")[:4]].tolist()) for t, w in vectors]
        self.order = np.array(sorted(range(len(vectors)), key=leading.__getitem__), np.int64)
        self.block, blocks = block, -(-len(vectors) // block)
        uses = np.zeros(n_terms, np.int64)
        for terms, _ in vectors:
            uses[terms] += 1
        frequent = np.flatnonzero(uses > FREQUENT * len(vectors))
        self.column = np.full(n_terms, -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        self.frequent = np.zeros((blocks * block, len(frequent)), np.float32)
        uses[frequent] = 0
        self.starts = np.concatenate([[0], np.cumsum(uses)])
        self.owners, self.weights = np.zeros(self.starts[-1], np.min_scalar_type(len(vectors))), np.zeros(self.starts[-1], np.float32)
        free = self.starts[:-1].copy()
        for place, member in enumerate(self.order):
            terms, weights = vectors[member]
            column = self.column[terms]
            often, rare = column >= 0, terms[column < 0]
            self.frequent[place, column[often]] = weights[often]
            self.owners[free[rare]] = place
            self.weights[free[rare]] = weights[~often]
            free[rare] += 1
        self.greatest = self.frequent.reshape(blocks, block, len(frequent)).max(axis=1)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and numbers of up to ``k`` examples that share a term, the best first."""
        column = self.column[terms]
        often = np.zeros(self.frequent.shape[1], np.float32)
        often[column[column >= 0]] = weights[column >= 0]
        rare, own = terms[column < 0], weights[column < 0]
        lengths = self.starts[rare + 1] - self.starts[rare]
        at = spread(self.starts[rare], lengths)
        scores = np.bincount(self.owners[at], self.weights[at] * np.repeat(own, lengths), minlength=len(self.frequent))
        bounds = scores + np.repeat(self.greatest @ often, self.block)
        least = 0.0
        if len(self.order) > k:
            best = np.argpartition(-scores[: len(self.order)], k)[:k]
            least = float((scores[best] + self.frequent[best] @ often).min())
        near = np.flatnonzero((bounds > 0) & (bounds >= least - 1e-6))
        full = np.round(scores[near] + self.frequent[near] @ often, 6)
        if len(full) > k:
            chosen = full >= np.partition(full, len(full) - k)[len(full) - k]
            near, full = near[chosen], full[chosen]
        numbers = self.order[near]
        best = np.lexsort((numbers, -full))[:k]
        best = best[full[best] > 0]
        return full[best], numbers[best]


def vote(similarity: np.ndarray, labels: np.ndarray, prior: float = PRIOR) -> float:
    """Average of the labels found, weighted by similarity, with a clean vote mixed in."""
    return float(similarity @ labels / (similarity.sum() + prior))


def lists(values: pa.Array, sizes: Iterable[int]) -> pa.ListArray:
    """Consecutive values as lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), values)


class Learned(NamedTuple):
    """What the labelled examples teach: terms (hashes, ascending) and an index of the examples.

    ``strength`` is each term's association with the labels, ``unknown`` the weight of
    terms that no example has, and ``doc_ids`` and ``labels`` are those of the examples.
    """

    terms: np.ndarray
    weights: np.ndarray
    strength: np.ndarray
    unknown: float
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray


def learn(examples: list[Row]) -> Learned:
    """Weigh the terms of the examples and index their vectors."""
    examples = sorted(examples)
    sizes = [len(r.terms) // 8 for r in examples]
    terms, place = np.unique(np.frombuffer(b"".join(r.terms for r in examples), np.uint64), return_inverse=True)
    rows = np.split(place, np.cumsum(sizes)[:-1]) if examples else []
    toxic = np.repeat(np.array([r.toxic for r in examples], np.int64), sizes)
    sides = [np.bincount(place[toxic == label], minlength=len(terms)) for label in (0, 1)]
    n_toxic = sum(r.toxic for r in examples)
    strength = association(sides[1], sides[0], n_toxic, len(examples) - n_toxic) if examples else np.zeros(0)
    unknown = float(np.log(1 + len(examples)))
    weights = (unknown - np.log(sides[0] + sides[1])) * (1 + np.maximum(strength - CHANCE, 0))
    vectors = [(t, weigh(t, np.frombuffer(r.uses, np.int32), weights).astype(np.float32)) for t, r in zip(rows, examples)]
    index = BlockMaxIndex(vectors, len(terms))
    doc_ids, labels = (np.array([r[c] for r in examples], np.int64) for c in ("doc_id", "toxic"))
    return Learned(terms, weights, strength, unknown, index, doc_ids, labels)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_association: float = MIN_ASSOCIATION,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Score every text of ``docs`` from 0 to 1; a higher score means more likely toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored, and of
    several labels of a document the greatest counts).  Up to ``max_examples``
    labelled documents are learned from; they also give the terms and their document
    frequencies, so what the driver holds doesn't grow with ``docs``.
    Returns one row per row of ``docs``: ``doc_id``, ``score``, the ``neighbours`` that
    voted and the ``terms`` found that tell the labels apart, the strongest first.
    Equal texts have equal scores.  Texts that share no term with an example, null and
    empty ones among them, get 0.  Other columns are left out.
    """
    texts = docs.select("doc_id", "text")
    sample = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = stage(sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples), "toxicity-sample")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, _, rows = text_terms(batch["text"])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "toxic": batch["toxic"],
                "terms": [own[at].tobytes() for at, _ in rows],
                "uses": [uses.astype(np.int32).tobytes() for _, uses in rows],
            })

    examples = texts.join(F.broadcast(sample), "doc_id").mapInPandas(pack, EXAMPLES)
    model = docs.sparkSession.sparkContext.broadcast(learn(examples.where(F.length("terms") > 0).distinct().collect()))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        learned = model.value
        for batch in (b.slice(start, JUDGED_AT_ONCE) for b in batches for start in range(0, b.num_rows, JUDGED_AT_ONCE)):
            own, spelled, rows = text_terms(batch["text"].to_pylist())
            at, found, evidence = places(own, learned.terms), [], []
            for numbers, uses in rows:
                terms, known_uses, rest = split_known(at[numbers], uses)
                weights = weigh(terms, known_uses, learned.weights, rest * learned.unknown**2)
                found.append(learned.index.nearest(terms, weights, neighbours))
                strength = np.where(at[numbers] >= 0, learned.strength[at[numbers]], 0) if len(terms) else np.zeros(0)
                telling = np.flatnonzero(strength >= min_association)
                words_found = sorted((-strength[n], spelled[numbers[n]]) for n in telling)
                evidence.append([word.decode("utf-8", "replace") for _, word in words_found])
            similarity = np.concatenate([s for s, _ in found])
            voters = np.concatenate([n for _, n in found])
            votes = pa.StructArray.from_arrays([
                pa.array(learned.doc_ids[voters], pa.int64()), pa.array(similarity, pa.float64()), pa.array(learned.labels[voters], pa.int32()),
            ], ["doc_id", "similarity", "toxic"])
            scores = [vote(s, learned.labels[n]) for s, n in found]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].cast(pa.int64()), pa.array(scores, pa.float64()), lists(votes, (len(n) for _, n in found)),
                pa.array(evidence, pa.list_(pa.string())),
            ], ["doc_id", "score", "neighbours", "terms"])

    return texts.mapInArrow(judge, SCORES)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``docs`` with a score below ``threshold``, all columns kept.

    Rows without ``doc_id`` are kept.
    """
    rejected = score_toxicity(docs, labels).where(F.col("score") >= threshold).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
