"""Credentials in texts, told apart from examples by who else has them.

Patterns alone can't tell a live password from one that a manual prints.  So every
candidate is hashed and counted over the whole corpus: one that many owners have was
copied from an example, one that a single owner has is likely theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from postpulse.llm.staging import stage

#: Kind, pattern, and fewest characters of the last group, or of the whole match without groups.
PATTERNS = [
    ("assign", r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"AKIA[A-Z0-9]+", 20),
    ("hex", r"[0-9a-f]{24,}", 24),
]
#: Strings without a telling name or beginning; they count only if a single owner has them.
UNNAMED = "unnamed"
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{24,}")
#: Owners from which on a candidate counts as a copied example.
COPIED_FROM = 2
#: A secret with more than this share of all uses is joined apart; there are fewer than its inverse.
HOT_SHARE = 0.001

KINDS = [kind for kind, _, _ in PATTERNS] + [UNNAMED]
COMPILED = [(kind, re.compile(pattern, re.ASCII), least) for kind, pattern, least in PATTERNS]
CANDIDATES = (
    "doc_id long, owner string, repository string,"
    " spans array<struct<kind:string,start:int,end:int,secret_start:int,secret:long>>"
)


def looks_random(text: str) -> bool:
    """Upper-case and lower-case letters and digits, none of them rare."""
    upper, lower, digits = (sum(map(kind, text)) for kind in (str.isupper, str.islower, str.isdigit))
    return min(upper, lower, digits) * 10 >= len(text)


def candidates(text: str) -> list[dict]:
    """Spans of possible credentials, by start and kind, each with the hash of its secret part."""
    found, taken = [], []
    for order, (kind, pattern, least) in enumerate(COMPILED):
        for match in pattern.finditer(text):
            secret = match[match.lastindex or 0]
            if len(secret) >= least:
                found.append((match.start(), order, match.end(), match.start(match.lastindex or 0), secret))
                taken.append(match.span())
    for match in RANDOM.finditer(text):
        if looks_random(match[0]) and not any(a < match.end() and match.start() < b for a, b in taken):
            found.append((match.start(), len(COMPILED), match.end(), match.start(), match[0]))
    return [
        {"kind": KINDS[order], "start": start, "end": end, "secret_start": at, "secret": xxh3_64_intdigest(secret) - 2**63}
        for start, order, end, at, secret in sorted(found)
    ]


def ownership(uses: DataFrame) -> DataFrame:
    """Distinct owners and repositories of every secret, and its number of uses."""
    single = uses.groupBy("secret", "owner", "repository").agg(F.count("*").alias("uses"))
    owned = single.groupBy("secret", "owner").agg(F.count("*").alias("repositories"), F.sum("uses").alias("uses"))
    return owned.groupBy("secret").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.sum("uses").alias("uses")
    )


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", copied_from: int = COPIED_FROM) -> DataFrame:
    """Find credentials in every text and say which are live-looking.

    ``owner`` and ``repository`` name the columns that say whose a text is and where it
    lies; rows without an owner share one.  Returns one row per row of ``docs``: ``doc_id``
    and ``secrets``, an array by start and kind of ``start``, ``end`` (code points, end
    exclusive), ``kind``, ``secret_start`` (where the secret part begins, which reaches to
    ``end``), the distinct ``owners`` and ``repositories`` of the secret part in
    all texts, and ``live``: fewer than ``copied_from`` owners have it.  Named kinds are
    always listed; random-looking strings without a name only if they are live.  Null and
    empty texts have an empty array.  Other columns are left out.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(spans=[candidates(text or "") for text in batch["text"]])

    texts = docs.select("doc_id", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"), "text")
    scanned = texts.mapInPandas(scan, CANDIDATES)
    scanned = stage(scanned.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    uses = scanned.select("row", "owner", "repository", F.explode("spans").alias("span")).select("*", "span.secret")
    known = stage(ownership(uses), "secret-owners")
    least = HOT_SHARE * (known.agg(F.sum("uses")).first()[0] or 0)
    hot = known.where(F.col("uses") > least).drop("uses")
    rare = known.where(F.col("uses") <= least).drop("uses")
    judged = uses.join(F.broadcast(hot), "secret").unionByName(
        uses.join(F.broadcast(hot.select("secret")), "secret", "left_anti").join(rare, "secret")
    )
    judged = judged.withColumn("live", F.col("owners") < copied_from).where(F.col("live") | (F.col("span.kind") != UNNAMED))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("span.kind"))
    listed = judged.select("row", F.struct(
        "span.start", order.alias("order"), "span.end", "span.kind", "span.secret_start", "owners", "repositories", "live"
    ).alias("secret")).groupBy("row").agg(F.array_sort(F.collect_list("secret")).alias("secrets"))
    secrets = F.transform("secrets", lambda s: s.dropFields("order"))
    return scanned.select("doc_id", "row").join(listed.select("row", secrets.alias("secrets")), "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array().cast(listed.select(secrets).schema[0].dataType)).alias("secrets")
    )
