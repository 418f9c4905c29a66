"""Reading the windowed JSON export: validation, quarantine and de-duplication."""

import datetime as dt
import os

from postpulse.plans import export_jobs

# Export lines made up for the test; BAD lines are deliberately broken.
GOOD = [
    '{"inicio":"2025-05-01T07:00:00.000-03:00","fim":"2025-05-01T08:00:00.000-03:00","conteudo":"#A","contagem":3}',
    '{"inicio":"2025-05-01T10:30:00.000Z","fim":"2025-05-01T11:30:00.000Z","conteudo":"#B,","contagem":1,"x":5}',
]
BAD = [
    '{"inicio":"2025-05-01T10:00:00.000Z","fim":"2025-05-01T11:00:00.000Z","conteudo":"#C"}',
    '{"inicio":"2025-05-01T10:00:00.000Z","fim":"2025-05-01T11:00:00.000Z","conteudo":"#C","contagem":"4"}',
    '{"inicio":"2025-05-01T10:00:00.000Z","fim":"2025-05-01T11:00:00.000Z","conteudo":"#C","contagem":4.5}',
    '{"inicio":"2025-05-01T10:00:00.000Z","fim":"2025-05-01T11:00:00.000Z","conteudo":null,"contagem":4}',
    '{"inicio":"2025-05-01T10:00:00.000","fim":"2025-05-01T11:00:00.000Z","conteudo":"#C","contagem":4}',
    '{"inicio":"2025-05-01T10:00:00.000Z","fim":"2025-05-01T11:00:00.000Z","conteudo":7,"contagem":4}',
    '{"inicio":"2025-05-01T10:00:00.000Z","fim":"2025-05-01T1',
    '[1, 2]',
]


def _stage(folder):
    with open(os.path.join(folder, "part-00000-aaa-c000.json"), "w") as fh:
        fh.write("\n".join(GOOD + BAD[:4]) + "\n")
    # Same instant as the first good line, written with Z, by a restarted batch.
    same = GOOD[0].replace("07:00:00.000-03:00", "10:00:00.000Z").replace("08:00:00.000-03:00", "11:00:00.000Z")
    with open(os.path.join(folder, "part-00000-bbb-rerun-c000.json"), "w") as fh:
        fh.write("\n".join([same, GOOD[1]] + BAD[4:]) + "\n")


def test_load_writes_quarantine(spark, scratch):
    _stage(scratch)
    q = os.path.join(scratch, "_quarantine")
    rows = export_jobs.window_export_load(spark, scratch, quarantine=q)
    assert rows.count() == 2
    assert spark.read.parquet(q).count() == len(BAD)


def test_rollups_keep_tiling_windows(spark, scratch):
    _stage(scratch)
    daily = [tuple(r) for r in export_jobs.daily_hashtag_totals(spark, scratch).collect()]
    assert daily == [("2025-05-01", "#A", 3)]
    ranked = [tuple(r) for r in export_jobs.hashtag_date_range_ranking(spark, scratch, "2025-05-01", "2025-05-01").collect()]
    assert ranked == [("#A", 3)]
    assert export_jobs.hashtag_date_range_ranking(spark, scratch, "2025-05-02", "2025-05-03").count() == 0
    monthly = [tuple(r) for r in export_jobs.monthly_hashtag_totals(spark, scratch).collect()]
    assert monthly == [("2025-05", "#A", 3)]


def _random_line(rnd) -> str:
    """A made-up export line, valid or broken in one of many ways."""
    import json

    def instant():
        base = rnd.choice(["2025-05-01T10:00:00"] * 6 + ["2025-02-30T10:00:00", "2025-05-01T25:00:00",
                                                         "2025-05-01 10:00:00", "2025-05-01T10:00"])
        frac = rnd.choice([".000"] * 6 + ["", ".5", ".123456"])
        zone = rnd.choice(["Z", "-03:00"] * 4 + ["+00:00", "", "-0300"])
        return json.dumps(base + frac + zone)

    values = {
        "inicio": instant, "fim": instant,
        "conteudo": lambda: rnd.choice(['"#A"'] * 8 + ['"#b,"', '"#"', "7", "null", '"\\u00c9"', '["x"]', "true"]),
        "contagem": lambda: rnd.choice(["3"] * 12 + ["0", "-1", '"4"', "4.5", "4.0", "1e2", "null",
                                                     "99999999999999999999", "true", "NaN"]),
    }
    members = [(k, f()) for k, f in values.items()]
    if rnd.random() < 0.1:
        members.pop(rnd.randrange(len(members)))
    if rnd.random() < 0.1:
        members.append(("extra", '{"n": [1, 2]}'))
    rnd.shuffle(members)
    sep = rnd.choice([":", ": ", " : "])
    body = "{" + ", ".join(f'"{k}"{sep}{v}' for k, v in members) + "}"
    r = rnd.random()
    if r < 0.05:
        body = body[: rnd.randrange(len(body))]
    elif r < 0.08:
        body = body.replace('"', "'")
    elif r < 0.10:
        body += " x"
    elif r < 0.12:
        body = "[" + body + "]"
    elif r < 0.14:
        body = "  " + body + "  "
    return body
