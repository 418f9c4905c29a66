"""The corpus pipeline on a small made-up corpus with odd rows."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, lines_dropped string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


def test_each_kind_of_bad_text_goes_and_the_rest_is_encoded(spark, scratch):
    item, footer = prose(1, 14), "Read more on our front page"
    texts = {n: prose(10 + n, 40) + (" vile" if n % 4 == 0 else "") for n in range(60)}
    texts |= {100 + n: f"{prose(200 + n, 40)}\n{footer}" for n in range(12)}
    texts |= {300: prose(300, 50), 301: prose(300, 50), 302: f"{prose(302, 20)} {item} {prose(303, 20)}", 303: None, 304: ""}
    rows = [(n, t, "en", "s", len(t or ""), None) for n, t in texts.items()]
    rows += [rows[1], (None, prose(400, 30), None, None, None, "x")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(n, 0, int(n % 4 == 0)) for n in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    clean = {n for n in range(60) if n % 4} | {*range(100, 112), 300, 303, 304, None}
    assert set(found) == clean
    assert found[100].decoded_text == prose(200, 40) and found[300].decoded_text == texts[300]
    assert found[303].token_ids == [] and found[None].decoded_text == prose(400, 30)
