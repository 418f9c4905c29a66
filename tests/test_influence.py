"""Influence scores against the solution of their equations, on made-up posts."""

import random

import numpy as np
import pytest

from postpulse.operators.influence import account_influence

POSTS = "username string, text string"


def solved(posts):
    """Scores from the linear equations, and mentions by others."""
    links, accounts = {}, set()
    for name, text in posts:
        if name is None:
            continue
        accounts.add(name.upper())
        for token in (text or "").split(" "):
            if token.startswith("@") and len(token) > 1:
                accounts.add(token[1:].upper())
                if token[1:].upper() != name.upper():
                    links[name.upper(), token[1:].upper()] = links.get((name.upper(), token[1:].upper()), 0) + 1
    order = sorted(accounts)
    at, n = {a: i for i, a in enumerate(order)}, len(order)
    moves = np.zeros((n, n))
    for (author, account), uses in links.items():
        moves[at[account], at[author]] = uses
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.where(out > 0, out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    return {a: (sum(u for (_, m), u in links.items() if m == a), scores[i]) for a, i in at.items()}


def check(spark, posts):
    rows = account_influence(spark.createDataFrame(posts, POSTS)).collect()
    expected = solved(posts)
    assert len(rows) == len(expected)
    for r in rows:
        mentions, score = expected[r.account]
        assert r.mentions == mentions and r.score == pytest.approx(score, rel=1e-4)
    if rows:
        assert sum(r.score for r in rows) == pytest.approx(1)


def test_scores_solve_the_equations(spark):
    draw = random.Random(4)
    names = [f"user{n}" for n in range(12)]
    posts = [(draw.choice([*names, "USER1", None]), " ".join(draw.choices([*(f"@{n}" for n in names), "@other,", "@", "word"], k=3))) for _ in range(60)]
    check(spark, [*posts, ("silent", None), ("user3", "@user3"), ("user3", "@User3 @")])


def test_two_accounts_that_only_mention_each_other(spark):
    check(spark, [("a", "@b"), ("b", "@a"), ("c", "@a")])


def test_no_posts(spark):
    assert account_influence(spark.createDataFrame([], POSTS)).count() == 0
