"""Token rules: split at U+0020 only, full upper-case folding, UTF-16 lengths."""

from collections import Counter

import oracles
from pyspark.sql import functions as F

from postpulse.functions.text import utf16_longer_than, utf16_units
from postpulse.operators.tokens import hashtag_tokens, post_tokens, word_tokens

# Post texts made up for the test.  Each case: text, strict hashtags, all
# hashtags, words (the keys one post contributes).
CASES = [
    ("#vídeo #VÍDEO", ["#VÍDEO", "#VÍDEO"], ["#VÍDEO", "#VÍDEO"], ["#VÍDEO", "#VÍDEO"]),
    ("# ## #a", ["##", "#A"], ["#", "##", "#A"], []),
    ("#tag, (#tag) a#b", ["#TAG,"], ["#TAG,"], ["#TAG,", "(#TAG)"]),
    (" one  four ", [], [], ["FOUR"]),
    ("x\n#hid #a\t#b", ["#A\t#B"], ["#A\t#B"], ["X\n#HID", "#A\t#B"]),
    ("daß straße", [], [], ["STRASSE"]),
    ("🍀 🍀🍀", [], [], ["🍀🍀"]),
    ("ﬁne ﬁnal ＃full #🍀", ["#🍀"], ["#🍀"], ["FINAL", "＃FULL"]),
    ("", [], [], []),
    (None, [], [], []),
]


def _posts(spark):
    rows = [(str(i), "1:00", t, None, None, None) for i, (t, *_) in enumerate(CASES)]
    return spark.createDataFrame(rows, "date string, hour string, text string, source string, "
                                       "username string, hashtags string")


def _by_post(df, col):
    got = {}
    for r in df.collect():
        got.setdefault(r["date"], Counter())[r[col]] += 1
    return got


def test_hashtag_and_word_keys(spark):
    posts = _posts(spark)
    strict = _by_post(hashtag_tokens(posts, keep=["date"], min_units=2), "hashtag")
    loose = _by_post(hashtag_tokens(posts, keep=["date"], min_units=1), "hashtag")
    words = _by_post(word_tokens(posts, keep=["date"]), "word")
    for i, (text, want_strict, want_all, want_words) in enumerate(CASES):
        key = str(i)
        assert strict.get(key, Counter()) == Counter(want_strict), text
        assert loose.get(key, Counter()) == Counter(want_all), text
        assert words.get(key, Counter()) == Counter(want_words), text


def test_post_tokens_match_python_rules(spark):
    posts = _posts(spark)
    got = Counter(tuple(r) for r in post_tokens(posts).select("token", "folded", "units").collect())
    want = Counter()
    for text, *_ in CASES:
        for t in oracles.tokens(text):
            want[(t, oracles.fold(t), oracles.units(t))] += 1
    assert got == want


def test_tokens_rejoin_to_collapsed_text(spark):
    posts = _posts(spark).withColumn("id", F.monotonically_increasing_id())
    rows = (
        posts.where(F.col("text").isNotNull())
        .select("text", F.array_join(F.filter(F.split("text", " "), lambda t: t != ""), " ").alias("j"))
        .collect()
    )
    for r in rows:
        assert r["j"] == " ".join(oracles.tokens(r["text"]))


def test_utf16_length(spark):
    df = spark.createDataFrame([("a",), ("🍀",), ("🍀🍀",), ("abc",), ("ab🍀",), ("daß",)], "t string")
    rows = df.select("t", utf16_units(F.col("t")).alias("u"), utf16_longer_than(F.col("t"), 3).alias("w")).collect()
    for r in rows:
        assert r["u"] == oracles.units(r["t"])
        assert r["w"] == (oracles.units(r["t"]) > 3)


def test_random_texts_match_python_rules(spark):
    import random

    rnd = random.Random(9)
    alphabet = ["a", "B", "é", "Ç", "ß", "ﬁ", "ﬂ", "#", "#", "@", " ", " ", " ", "\t", "\n", ",", ".",
                "🍀", "📰", "＃", "1", "&amp;", "ãé", "ñ"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(1500)]
    rows = [(str(i), "1:00", t, None, None, None) for i, t in enumerate(texts)]
    posts = spark.createDataFrame(rows, "date string, hour string, text string, source string, "
                                        "username string, hashtags string")
    got = Counter(tuple(r) for r in post_tokens(posts).select("date", "token", "folded", "units").collect())
    want = Counter()
    for i, t in enumerate(texts):
        for tok in oracles.tokens(t):
            want[(str(i), tok, oracles.fold(tok), oracles.units(tok))] += 1
    assert got == want
    strict = Counter(r["hashtag"] for r in hashtag_tokens(posts).collect())
    assert strict == oracles.hashtag_counts([(None, None, t) for t in texts])
    words = Counter(r["word"] for r in word_tokens(posts).collect())
    assert words == oracles.word_counts([(None, None, t) for t in texts])
