"""Periodic runs, whitening and secret scans against brute force.

All texts, vectors and credentials here are made up for the tests.
"""

import random

import numpy as np
import pytest

from postpulse.llm import periodic_runs, secret_scan, whitening

ODD = [None, "", " \n\t", "one"]


def all_runs(words):
    """Every run by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(draw):
    kinds, words = draw.choice([1, 2, 3, 8, 50]), []
    while len(words) < 150:
        phrase = [draw.randrange(kinds) for _ in range(draw.randint(1, 40))]
        words += (phrase * 9)[: draw.randint(len(phrase), 7 * len(phrase))]
    return words[:350]


@pytest.mark.parametrize("portion", [1, 7, 1000])
def test_runs_equal_brute_force_however_words_arrive(portion):
    draw = random.Random(portion)
    for _ in range(150):
        words = repetitive(draw)
        assert periodic_runs.find_runs(np.array(words), portion) == all_runs(words), words


def test_one_period_of_each_run_stays(spark):
    texts = [*ODD, "start " + "buy it now " * 9 + "end", "a b " * 11, "a b " * 12]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: (r.text, [tuple(x) for x in r.runs]) for r in periodic_runs.collapse_runs(docs).collect()}
    assert rows == {
        0: ("", []), 1: ("", []), 2: ("", []), 3: ("one", []), 4: ("start buy it now end", [(1, 27, 3)]),
        5: (("a b " * 11).strip(), []), 6: ("a b", [(0, 24, 2)]),
    }
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_whitened_vectors_are_uncorrelated_and_deviations_exact(spark):
    draw = np.random.default_rng(5)
    mixed = (draw.normal(size=(300, 4)) @ draw.normal(size=(4, 4)) * 100).astype(int) + 10**6
    rows = [(n, v.tolist(), 1.0) for n, v in enumerate(mixed)]
    odd = [(900, None, 1.0), (901, [1, None, 2, 3], 1.0), (902, [], 1.0), (903, [5, 6], 1.0), (None, mixed[0].tolist(), 1.0)]
    copies = [(500 + n, mixed[0].tolist(), 1.0) for n in range(200)]
    vectors = spark.createDataFrame(rows + odd + copies, "vec_id long, numbers array<long>, whitened double")
    white = whitening.whiten(vectors, 3).toPandas().sort_values(["vec_id", "component"])
    assert white["vec_id"].tolist() == [n for n in [*range(300), *range(500, 700)] for _ in range(3)]
    single = np.unique(mixed, axis=0)
    n = len(single)
    exact = ((n * mixed - single.sum(axis=0)) ** 2).sum(axis=1)
    assert white["n"].unique().tolist() == [n] and white["deviation"][:900:3].tolist() == exact.tolist()
    values = white["whitened"].to_numpy()[:900].reshape(-1, 3)[np.unique(mixed, axis=0, return_index=True)[1]]
    assert np.allclose(np.cov(values.T, bias=True), np.eye(3), atol=1e-9)
    shares = np.linalg.eigvalsh(np.cov(single.T, bias=True))[::-1]
    assert np.allclose(white["explained"][:3], (shares / shares.sum())[:3]) and white["identity_error"].max() < 1e-9
    assert whitening.whiten(vectors.limit(0)).count() == 0


def test_sums_of_squares_are_exact_beyond_long(spark):
    numbers = [[2**40, 0], [-(2**40), 1], [0, 2**39]]
    vectors = spark.createDataFrame([(n, v) for n, v in enumerate(numbers)], "vec_id long, numbers array<long>")
    own = whitening.fit(vectors)[2]
    expected = np.linalg.eigvalsh(np.cov(np.array(numbers, float).T, bias=True))[::-1]
    assert np.allclose(own.explained, expected / expected.sum(), rtol=1e-12)


def test_secrets_of_one_owner_are_live(spark):
    key, own = "AKIA" + "EXAMPLE0" * 2, "aB3" * 10
    texts = [
        ("a", f'password = "hunter2hunter2" {own}'), ("a", f"see {key} {key}"), ("b", f"see {key}"), ("b", "é token: short secret=tiny"),
        (None, "PASSWORD:abcdef"), ("c", None), ("c", ""), ("c", f"{'0123456789ab' * 2}cdef"), ("a", "paſſword=abcdefg"),
    ]
    docs = spark.createDataFrame([(n, o, t, "x") for n, (o, t) in enumerate(texts)], "doc_id long, source string, text string, secrets string")
    rows = {r.doc_id: [(s.kind, s.start, s.end, s.owners, s.repositories, s.live) for s in r.secrets] for r in secret_scan.find_secrets(docs).collect()}
    assert rows == {
        0: [("assign", 0, 26, 1, 1, True), ("unnamed", 28, 58, 1, 1, True)],
        1: [("access", 4, 24, 2, 2, False), ("access", 25, 45, 2, 2, False)], 2: [("access", 4, 24, 2, 2, False)],
        3: [], 4: [("assign", 0, 15, 1, 1, True)], 5: [], 6: [], 7: [("hex", 0, 28, 1, 1, True)], 8: [],
    }
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
