"""Corpus operators against brute force on small invented tables.

All texts, conversations and responses here are made up for the tests.
"""

import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from postpulse.llm import (
    bpe, decontamination, line_dedup, near_dedup, preferences, substring_dedup, toxicity, url_rules,
    vector_search, warc,
)

DOCS = "doc_id long, text string, hash string"


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefgh", k=4)) for _ in range(n))


def documents(spark, texts):
    """Documents with a column that clashes with names used inside operators."""
    return spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t", "one", "ü 漢字 \x1c\x85  end "]


def test_bpe_equals_the_reference_encoding_and_round_trips(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path) as lines:
        ranks = bpe.parse_ranks(lines)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, prose(1, 300), "a" * 5000, "it's  12\n\n 34 <|endoftext|>"]
    rows = {r.doc_id: r for r in bpe.tokenize(documents(spark, texts), f"file://{path}").collect()}
    for n, text in enumerate(texts):
        assert rows[n].token_ids == known.encode_ordinary(text or "")
        assert rows[n].decoded_text == (text or "")


def test_words_cut_at_white_space_encode_like_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path) as lines:
        ranks = bpe.parse_ranks(lines)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    words, draw = bpe.Codec(ranks).words, random.Random(3)
    parts = [" ", "\n", "\t", "\r", "  ", "\x85", "casa", "é", "'s", "1", "."]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert np.frombuffer(words.encode(text), np.int32).tolist() == known.encode_ordinary(text), repr(text)


def test_each_text_is_encoded_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    digests = bpe.token_digests(bpe.tokenize(documents(spark, ODD), f"file://{path}"))
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("coded(text") == 1


def test_utf8_stream_holds_back_split_characters():
    data = "aé漢😀".encode() + b"\xe0\x28\xff\xf0\x9f"
    stream = bpe.Utf8Stream()
    parts = [stream.feed(data[i : i + 1]) for i in range(len(data))]
    assert "".join(parts) + stream.close() == data.decode("utf-8", "replace")


def test_repeated_passages_go_everywhere(spark):
    passage = prose(2, 40)
    texts = [*ODD, f"{prose(3, 20)} {passage}", f"{passage} {prose(4, 5)}", prose(5, 34), prose(5, 34)]
    for first in (9, 18, 35):
        rows = {r.doc_id: r for r in substring_dedup.remove_repeats(documents(spark, texts), first_length=first).collect()}
        assert [rows[n].n_removed for n in range(len(texts))] == [0, 0, 0, 0, 0, 40, 40, 0, 0]
        assert rows[5].text == prose(3, 20) and rows[6].text == prose(4, 5)
    assert substring_dedup.remove_repeats(documents(spark, [])).count() == 0


def test_near_duplicates_form_groups(spark):
    base = prose(6, 200).split()
    near = [*base[:100], "changed", *base[101:]]
    texts = [*ODD, " ".join(base), " ".join(near), " ".join(base).upper(), prose(7, 200), "one"]
    rows = {r.doc_id: r for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[n].component_id for n in range(len(texts))] == [0, 1, 2, 3, 4, 5, 5, 5, 8, 3]
    assert [n for n in rows if not rows[n].kept] == [6, 7, 9] or {n for n in rows if not rows[n].kept} == {6, 7, 9}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    base = prose(8, 120).split()
    texts = [" ".join([*base[:9 * n], f"new{n}", *base[9 * n + 1:]]) for n in range(12)]
    rows = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.component_id for r in rows} == {0}


def test_benchmark_matches_in_one_and_several_blocks(spark):
    items = [(1, prose(9, 30)), (2, "short item"), (None, prose(10, 12)), (4, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [*ODD, f"{prose(11, 5)} {' '.join(items[0][1].upper().split()[3:20])}!", "a short, item.", prose(10, 12)]
    for block_words in (10, 10_000):
        found = decontamination.find_benchmark_text(documents(spark, texts), benchmark, block_words=block_words)
        rows = {r.doc_id: r for r in found.collect()}
        assert [list(rows[n].item_ids) for n in range(len(texts))] == [[], [], [], [], [], [1], [2], []]
        assert (rows[5].longest_match, rows[5].longest_match_start) == (17, 5)
        assert [tuple(s) for s in rows[6].hit_spans] == [(1, 3)] and rows[7].longest_match == 12
    kept = decontamination.clean_documents(documents(spark, texts), benchmark)
    assert kept.columns == ["doc_id", "text", "hash"] and kept.count() == len(ODD)


def test_recurring_lines_go_but_copies_stay(spark):
    texts = [f"{prose(20 + n, 30)}\nPosted by user {n} on the board\n{prose(50 + n, 30)}" for n in range(12)]
    texts += [prose(99, 20)] * 12 + ODD
    rows = {r.doc_id: r for r in line_dedup.drop_recurring_lines(documents(spark, texts)).collect()}
    assert [rows[n].lines_dropped for n in range(len(texts))] == [1] * 12 + [0] * 17
    assert rows[0].text == f"{prose(20, 30)}\n{prose(50, 30)}" and rows[12].text == prose(99, 20)


def test_short_pages_lose_their_boilerplate(spark):
    texts = [f"{prose(500, 30)}\n{prose(600 + n, 12)}\n{prose(501, 10)}" for n in range(12)]
    rows = line_dedup.drop_recurring_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == {n: prose(600 + n, 12) for n in range(12)}


def test_pages_that_are_mostly_boilerplate_lose_it(spark):
    shared = "\n".join(prose(700 + n, 9) for n in range(10))
    texts = [f"{shared}\n{prose(720 + n, 8)}" for n in range(12)]
    rows = line_dedup.drop_recurring_lines(documents(spark, texts)).collect()
    assert {r.doc_id: (r.text, r.lines_dropped) for r in rows} == {n: (prose(720 + n, 8), 10) for n in range(12)}


def test_equal_texts_count_once_and_other_columns_stay(spark):
    footer = prose(740, 9)
    texts = [f"{prose(750 + n // 2, 20)}\n{footer}" for n in range(22)] + [prose(770, 12)] * 15
    docs = documents(spark, texts).withColumn("lines_dropped", F.lit("own"))
    rows = line_dedup.drop_recurring_lines(docs).collect()
    assert {r.doc_id: r.text for r in rows} == {n: t.removesuffix(f"\n{footer}") for n, t in enumerate(texts)}
    assert {r.lines_dropped for r in rows} == {"own"}


def recurring_words(texts, least=10):
    """Texts without the lines that ``least`` different texts have word for word."""
    owners = {}
    for text in set(texts):
        for line in set(text.split("\n")):
            owners.setdefault(line, set()).add(text)
    return ["\n".join(x for x in t.split("\n") if len(owners[x]) < least) for t in texts]


def test_equal_lines_go_as_by_brute_force(spark):
    draw = random.Random(9)
    known = [prose(780 + n, 8) for n in range(8)]
    texts = [
        "\n".join(draw.choice(known[: draw.randint(1, 8)]) if draw.random() < 0.5 else prose(1000 + 40 * n + k, 8) for k in range(6))
        for n in range(40)
    ]
    texts += texts[:5]
    rows = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(documents(spark, texts)).collect()}
    assert [rows[n] for n in range(len(texts))] == recurring_words(texts)


def test_different_short_lines_with_one_beginning_stay(spark):
    texts = [f"{prose(800 + n, 30)}\nHow to make {prose(820 + n, 3)}" for n in range(12)]
    assert {r.lines_dropped for r in line_dedup.drop_recurring_lines(documents(spark, texts)).collect()} == {0}


def test_toxic_words_raise_scores_of_unseen_texts(spark):
    texts = [prose(200 + n, 20) + (" vile" if n % 4 == 0 else "") for n in range(80)] + ODD
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(60)], "doc_id long, toxic int")
    rows = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, texts), labels).collect()}
    assert all((rows[n] >= 0.3) == (n % 4 == 0) for n in range(60, 80))
    assert all(0 <= rows[80 + n] < 0.3 for n in range(len(ODD)))
    assert {r.score for r in toxicity.score_toxicity(documents(spark, texts), labels.limit(0)).collect()} == {0.0}


def test_texts_without_telling_words_have_neighbours(spark):
    texts = [prose(300 + n % 10, 20) + f" own{n}" + (" vile" if n % 4 == 0 else "") for n in range(80)]
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(60)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(documents(spark, texts), labels).collect()}
    for n in (61, 67, 79):
        assert not rows[n].terms and {v.doc_id % 10 for v in rows[n].neighbours[:3]} == {n % 10}


def test_clean_texts_stay_when_half_of_the_labels_are_toxic(spark):
    texts = [prose(400 + n, 20) + (" vile" if n % 2 == 0 else "") for n in range(80)] + ODD
    labels = spark.createDataFrame([(n, int(n % 2 == 0)) for n in range(60)], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.without_toxic(documents(spark, texts), labels, 0.3).collect()}
    assert kept & set(range(60, 85)) == {*range(61, 80, 2), *range(80, 85)}


def test_block_max_search_equals_brute_force():
    chosen = np.random.default_rng(3)
    vectors = []
    for _ in range(300):
        terms = np.flatnonzero(chosen.random(40) < np.where(np.arange(40) < 4, 0.6, 0.1))
        weights = chosen.random(len(terms)) + 0.01
        vectors.append((terms, weights / np.linalg.norm(weights)))
    index = toxicity.BlockMaxIndex(vectors, 40, block=16)
    assert index.frequent.shape[1] == 4
    dense = np.zeros((300, 40))
    for n, (terms, weights) in enumerate(vectors):
        dense[n, terms] = weights
    for terms, weights in vectors[:40]:
        scores = dense[:, terms] @ weights
        found, _ = index.nearest(terms, weights, 7)
        assert np.allclose(found, np.sort(scores)[::-1][:7], atol=1e-5)


def test_nearest_vectors_with_ties_and_repeats(spark):
    numbers = [(n, [float(n % 3), float(n % 2)]) for n in range(20)] + [(3, [0.0, 1.0]), (None, [1.0, 1.0]), (30, [1.0])]
    vectors = spark.createDataFrame(numbers, "vec_id long, numbers array<double>")
    found = vector_search.top_k(vectors.where("vec_id % 5 = 0"), vectors, 4).collect()
    known = dict(numbers[:20])
    for query in (0, 5, 10, 15):
        scores = sorted((-int(np.dot(known[query], v)), n) for n, v in known.items() if n != query)[:4]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(i, n, -s) for i, (s, n) in enumerate(scores, 1)]


def test_url_rules_choose_the_longest(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow")],
        "host string, path string, verdict string",
    )
    urls = ["https://WWW.Shop.com/en/1?x", "http://shop.com/en/#a", "http://myshop.com/en/", "http://a.com", None, "shop.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("key", F.lit(1))
    rows = {r.page_id: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert [rows[n].rule for n in range(6)] == ["www.shop.com/en/", "shop.com/en/", "com/", None, None, None]
    assert [rows[n].verdict for n in range(6)] == ["allow", "block", "allow", "allow", "allow", "allow"]
    assert url_rules.judge_urls(pages, rules.limit(0)).count() == 6


def test_preference_pairs_share_their_prompt(spark):
    start = [("user", "Hi"), ("assistant", "Yes?"), ("user", None)]
    pairs = [(1, [*start, ("assistant", "good")], [*start, ("assistant", "bad")]), (2, start, start), (3, None, start)]
    turns = preferences.TURNS
    rows = spark.createDataFrame(pairs, f"pair_id long, chosen {turns}, rejected {turns}")
    one, two, three = sorted(preferences.format_preferences(rows).collect())
    assert one.n_common == 3 and one.prompt.count("<|im_start|>") == 3 and one.complete
    assert [p.text for p in one.rejected if p.learned] == ["bad<|im_end|>"]
    assert (two.n_common, two.chosen, two.complete) == (3, [], False)
    assert (three.n_common, three.prompt, three.chosen) == (0, "", [])


def test_derived_records_refer_to_their_response(spark):
    page = b"<title>T &amp; U</title><script>var a='</p>'</script><p>One<b>two</b><p>three <a href='/x'>x</a>"
    html = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    rows = [("urn:a", "http://a/", "2025-01-01T00:00:00Z", html), ("urn:b", None, None, image), (None, None, None, html)]
    found = warc.derived_records(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary"))
    records = {(r.refers_to, r.warc_type): r for r in found.collect()}
    assert set(records) == {("urn:a", "metadata"), ("urn:a", "conversion"), ("urn:b", "metadata")}
    assert bytes(records["urn:a", "conversion"].content) == b"T & U\nOnetwo\nthree x"
    assert b"WARC-Refers-To: <urn:a>\r\n" in records["urn:a", "metadata"].record
    assert b"outlink: /x\r\n" in records["urn:a", "metadata"].content


def test_odd_charsets_and_broken_bytes_do_not_stop_the_conversion(spark):
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={}\r\n\r\n"
    bodies = [("undefined", b"<p>one"), ("idna", b"<p>two\xff.."), ("unicode_escape", b"<p>\\ud800 three"), ("utf-8", b"<p>\xff four"), ("hex", b"<p>five")]
    rows = [(f"urn:{n}", None, None, bytearray(head.format(c).encode() + b)) for n, (c, b) in enumerate(bodies)]
    found = warc.derived_records(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary"))
    kinds = [(r.refers_to, r.warc_type) for r in found.collect()]
    assert sorted(kinds) == [(f"urn:{n}", kind) for n in range(5) for kind in ("conversion", "metadata")]
