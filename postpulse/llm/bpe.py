"""Byte-level BPE encoding and decoding with a lazily built finite-state transducer.

A rank file fixes the merges.  :class:`MergeTransducer` reads a text piece byte
by byte and emits a token as soon as no continuation can change it.  Its states
are found on demand: most of the possible ones never occur.  :class:`Utf8Stream`
turns the bytes of a token stream back into text while tokens arrive.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from postpulse.llm.worker_tables import kept

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PIECE = regex.compile(SPLIT_PATTERN)
#: White space before a space or line end: which of them joins the next word depends on both.
WIDE_SPACE = regex.compile(r"\s[ \n]")
#: Texts whose tokens a worker keeps.
KEPT_PIECES = 600_000
#: States kept at once in a worker; their table starts anew beyond them.
KEPT_STATES = 300_000
#: Texts coded at once, which bounds a worker's memory beside its tables.
CODED_AT_ONCE = 500
#: Tokens decoded per step of the streaming decoder.
DECODE_STEP = 8192


def parse_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and decimal rank."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class State(NamedTuple):
    """What the transducer knows of the bytes after the last emitted token.

    ``pending`` are those bytes, ``ends[i]`` is the token that ends after
    ``i + 1`` of them (-1: no continuation needs it), and ``open`` are the
    boundaries at which a token that is still being read may begin.
    """

    pending: bytes
    ends: tuple[int, ...]
    open: tuple[int, ...]


START = State(b"", (), (0,))
NEVER = 1 << 40


class Node(dict):
    """A state of the transducer with the steps found so far, by the next byte.

    A step is the token that would take up all pending bytes (-1: none), the tokens
    that become final and the next node.  ``refused`` has the steps for which that token
    may not follow the last emitted one.  ``rest`` are the tokens of the pending bytes
    where the piece ends here.
    """

    __slots__ = ("state", "rest", "refused", "find")

    def __init__(self, state: State, rest: tuple[int, ...], find: Callable[[State, int, bool], Step]):
        self.state, self.rest, self.refused, self.find = state, rest, None, find

    def __missing__(self, byte: int) -> Step:
        known = self[byte] = self.find(self.state, byte, True)
        return known

    def without_whole(self, byte: int) -> Step:
        """The step in which the pending bytes don't become one token."""
        if self.refused is None:
            self.refused = {}
        known = self.refused.get(byte)
        if known is None:
            known = self.refused[byte] = self.find(self.state, byte, False)
        return known


Step = tuple[int, tuple[int, ...], Node]


class MergeTransducer:
    """Encodes byte pieces as repeated lowest-rank merging would.

    Merging leaves two tokens side by side exactly if no merge across their
    boundary comes first.  So each prefix of a piece has one last token, and the
    boundaries that a longer piece can still use are those from which the
    remaining bytes begin some token.  Tokens up to the last boundary shared by
    all of these are final: the lookahead never exceeds the longest token.
    """

    def __init__(self, ranks: dict[bytes, int], kept_states: int = KEPT_STATES):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the rank file lacks single bytes, {missing[0]} for one")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.openings = {t[:i] for t in ranks for i in range(len(t))}
        self.kept_states = kept_states
        self.pairs: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[bytes, bool], list[tuple[bytes, int]]] = {}
        self.forget_states()

    def forget_states(self) -> None:
        """Start the tables anew with the state in which every piece begins."""
        self.nodes: dict[State, Node] = {}
        self.n_steps = 0
        self.start = self.node(START)

    def node(self, state: State) -> Node:
        found = self.nodes.get(state)
        if found is None:
            found = self.nodes[state] = Node(state, self.tokens_to(len(state.pending), state.ends), self.step)
        return found

    def merge(self, piece: bytes, down_to: int = 1) -> list[bytes]:
        """Lowest-rank merging as defined, until ``down_to`` parts are left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > down_to:
            joined = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            rank = min(joined)
            if rank == NEVER:
                break
            at = joined.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, right: bool) -> list[tuple[bytes, int]]:
        """The parts that stand at one edge of a token while it is merged.

        Each comes with the rank of the merge that takes it up, the first part first.
        """
        known = self.edges.get((token, right))
        if known is None:
            known = [(token, NEVER)]
            if len(token) > 1:
                part = self.merge(token, 2)[-1 if right else 0]
                inner = self.edge(part, right)
                known = [*inner[:-1], (part, self.ranks[token]), *known]
            self.edges[token, right] = known
        return known

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether merging leaves these two neighbouring tokens as they are."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= 2 * self.kept_states:
                self.pairs.clear()
            known = self.pairs[left, right] = self._boundary_holds(left, right)
        return known

    def _boundary_holds(self, left: int, right: int) -> bool:
        a, b = self.edge(self.tokens[left], True), self.edge(self.tokens[right], False)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.ranks.get(x + y, NEVER)
            # Of equal ranks, the merge further left comes first.
            if rank < x_until and rank <= y_until and rank != NEVER:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def step(self, state: State, byte: int, allowed: bool) -> Step:
        """What the next byte does in a state; ``allowed`` if all pending bytes may become one token."""
        self.n_steps += 1
        pending, ends, open_ = state
        text = pending + bytes((byte,))
        whole = last = self.ranks.get(text, -1) if allowed else -1
        still = []
        for i in open_:
            rest = text[i:]
            if last < 0 and i and (token := self.ranks.get(rest, -1)) >= 0:
                if self.side_by_side(ends[i - 1], token):
                    last = token
            if rest in self.openings:
                still.append(i)
        ends, tokens, final = (*ends, last), self.tokens, len(text)
        still.append(final)
        for i in still[:-1]:
            while i != final:  # go back to where both paths meet
                if i > final:
                    i -= len(tokens[ends[i - 1]])
                else:
                    final -= len(tokens[ends[final - 1]])
        needed = [-1] * (len(text) - final)
        for i in still:
            while i > final and needed[i - final - 1] < 0:
                needed[i - final - 1] = ends[i - 1]
                i -= len(tokens[ends[i - 1]])
        after = State(text[final:], tuple(needed), tuple(i - final for i in still))
        return whole, self.tokens_to(final, ends), self.node(after)

    def tokens_to(self, end: int, ends: tuple[int, ...]) -> tuple[int, ...]:
        """The tokens from the first pending byte to a boundary."""
        found = []
        while end:
            found.append(ends[end - 1])
            end -= len(self.tokens[found[-1]])
        return tuple(reversed(found))

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece, each emitted once it is final; a piece that is a token stays whole."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if self.n_steps >= self.kept_states:
            self.forget_states()
        at, before, pairs, found = self.start, -1, self.pairs, []
        for byte in piece:
            whole, emitted, after = at[byte]
            if whole >= 0 <= before:
                fits = pairs.get((before, whole))
                if fits is None:
                    fits = self.side_by_side(before, whole)
                if not fits:
                    _, emitted, after = at.without_whole(byte)
            at = after
            if emitted:
                found += emitted
                before = emitted[-1]
        found += at.rest
        return found


class PieceTable(dict):
    """Token ids of the texts met lately, packed as 32-bit numbers.

    When ``kept`` texts are held, those not met since the last time go.
    """

    def __init__(self, transducer: MergeTransducer, kept: int = KEPT_PIECES):
        super().__init__()
        self.transducer, self.kept = transducer, kept
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            ids = self.packed(text)
        if len(text) <= 64:
            if len(self) >= self.kept // 2:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids

    def packed(self, piece: str) -> bytes:
        return array("i", self.transducer.encode(piece.encode())).tobytes()


class SpacedWords(PieceTable):
    """Token ids of a word with the space or line end before it.

    No piece reaches from one word over white space into the next, so a text can
    be cut before each single space or line end and the parts encoded by
    themselves.  Words after a space are kept without it, also those found as
    pieces of a longer word; other pieces have a table of their own.
    """

    def __init__(self, transducer: MergeTransducer, kept: int = KEPT_PIECES):
        super().__init__(transducer, kept)
        self.pieces = PieceTable(transducer, kept // 8)

    def packed(self, word: str) -> bytes:
        if word.isalpha():
            return super().packed(f" {word}")
        text = word if word.startswith("\n") else f" {word}"
        pieces = PIECE.findall(text)
        return super().packed(text) if len(pieces) == 1 else self.join(pieces)

    def join(self, pieces: list[str]) -> bytes:
        return b"".join([
            self[p[1:]] if p[0] == " " and not p[1:2].isspace() and len(p) > 1 else self.pieces[p] for p in pieces
        ])

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text."""
        if WIDE_SPACE.search(text):
            return self.join(PIECE.findall(text))
        first, *words = text.replace("\n", " \n").split(" ")
        return self.join(PIECE.findall(first)) + b"".join(map(self.__getitem__, words))


#: First byte of a multi-byte character: its length and the range of its second byte.
LEADS = {
    **{b: (2, 0x80, 0xBF) for b in range(0xC2, 0xE0)},
    **{b: (3, 0xA0 if b == 0xE0 else 0x80, 0x9F if b == 0xED else 0xBF) for b in range(0xE0, 0xF0)},
    **{b: (4, 0x90 if b == 0xF0 else 0x80, 0x8F if b == 0xF4 else 0xBF) for b in range(0xF0, 0xF5)},
}


class Utf8Stream:
    """Decodes UTF-8 that arrives in parts which may split characters.

    The state is the beginning of one unfinished character, at most three
    bytes.  Bytes that can't belong to a character become U+FFFD, as when the
    whole is decoded at once.
    """

    def __init__(self):
        self.held = b""

    @staticmethod
    def unfinished(data: bytes) -> int:
        """How many bytes at the end begin a character that may still go on."""
        for n in range(1, min(3, len(data)) + 1):
            lead = data[-n]
            if lead in LEADS:
                length, low, high = LEADS[lead]
                return n if n < length and (n == 1 or low <= data[1 - n] <= high) else 0
            if not 0x80 <= lead <= 0xBF:
                return 0
        return 0

    def feed(self, data: bytes) -> str:
        data = self.held + data
        cut = len(data) - self.unfinished(data)
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        held, self.held = self.held, b""
        return held.decode("utf-8", "replace")


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes], step: int = DECODE_STEP) -> Iterator[str]:
    """Text parts of a token stream, each as soon as its characters are whole."""
    stream, found = Utf8Stream(), map(tokens.__getitem__, ids)
    while part := b"".join(islice(found, step)):
        yield stream.feed(part)
    yield stream.close()


class Codec:
    """Encodes and decodes Arrow columns with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = MergeTransducer(ranks)
        self.words = SpacedWords(self.transducer)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = bytearray(), [0]
        for text in texts:
            ids += self.words.encode(text.as_py() or "")
            offsets.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    def decode(self, lists: pa.Array) -> pa.Array:
        tokens, ids = self.transducer.tokens, lists.values.to_numpy()
        bounds = lists.offsets.to_numpy()
        texts = ["".join(decode_stream(ids[a:b].tolist(), tokens)) for a, b in zip(bounds, bounds[1:])]
        return pa.array(texts, pa.string())


class Tokenizer:
    """Spark columns for one rank file; every Python worker compiles its own tables once.

    The rank file's lines are read with Spark, so the file may lie in any store.
    A vocabulary is a few megabytes whatever the corpus, hence the broadcast.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        ranks = parse_ranks(row.value for row in spark.read.text(rank_file).toLocalIterator())
        self.shared = spark.sparkContext.broadcast(ranks)
        self.key = self.shared._jbroadcast.id()

    def __getstate__(self):
        return {"shared": self.shared, "key": self.key}

    def codec(self) -> Codec:
        return kept(self.key, lambda: Codec(self.shared.value))

    def encode(self, column):
        """Token ids of a text column as ``array<int>``; null counts as empty."""
        @arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            return self.codec().encode(texts)

        return token_ids(column)

    def decode(self, column):
        """Text of a column of token ids."""
        @arrow_udf("string")
        def text(lists: pa.Array) -> pa.Array:
            return self.codec().decode(lists)

        return text(column)

    def round_trip(self, column):
        """Token ids of a text column and the text they decode to, as one struct.

        Decoding the result of :meth:`encode` in the same plan would encode every text twice.
        """
        @arrow_udf("token_ids array<int>, decoded_text string")
        def coded(texts: pa.Array) -> pa.Array:
            parts, codec = [], self.codec()
            for start in range(0, max(1, len(texts)), CODED_AT_ONCE):
                ids = codec.encode(texts.slice(start, CODED_AT_ONCE))
                parts.append(pa.StructArray.from_arrays([ids, codec.decode(ids)], ["token_ids", "decoded_text"]))
            return pa.concat_arrays(parts)

        return coded(column)


def tokenize(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded_text`` of every row of ``docs``.

    Every row gives one row, repeated ones too; null and empty texts have no
    tokens and decode to the empty text.  Other columns are left out.  Special
    tokens are ordinary text.
    """
    tokenizer = Tokenizer(docs.sparkSession, rank_file)
    coded = docs.select("doc_id", tokenizer.round_trip(F.col("text")).alias("coded"))
    return coded.select("doc_id", "coded.token_ids", "coded.decoded_text")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Token count and SHA-256 of the ids (decimal, comma-joined) and of the decoded bytes."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text"), 256).alias("decoded_sha256"),
    )
