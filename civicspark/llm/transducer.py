"""Byte-level byte-pair encoding by a finite-state transducer, and streaming decoding.

The merges of a rank file are compiled, as far as texts need it, into a
deterministic transducer that reads a piece byte by byte.  A state holds every
token that may still grow, each with the tokens before it that are not yet certain.
What all of them agree on is emitted, so the output lags by a few tokens at most.
"""

from __future__ import annotations

import base64
import codecs
import gc
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.session import ship_package

#: The split pattern published with the rank files: each match is encoded on its own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token pairs and pieces, and states, that a worker remembers before it starts anew.
REMEMBERED, STATES = 150_000, 300_000
#: Longer pieces are encoded but not remembered.
LONGEST_REMEMBERED = 64
#: Token ids that are decoded at a time.
IDS_AT_ONCE = 1 << 16
#: Rows converted at a time, so that a worker holds few texts and ids at once.
ROWS_AT_ONCE = 250
_NO_MERGE = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class _Remembered(dict):
    """Results of a function by argument.  When it is full, only what is asked for again stays.

    Arguments longer than ``longest`` are not remembered.
    """

    def __init__(self, of: Callable, longest: int | None = None):
        super().__init__()
        self.of, self.longest, self.older = of, longest, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.of(key)
        if self.longest is None or len(key) <= self.longest:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class ByteTransducer:
    """Encodes pieces of text to the token ids of a rank table, and decodes them.

    States are numbered as texts need them.  A state stands for the last emitted
    token (-1 at the start of a piece, or if it no longer matters) and hypotheses:
    the trie node of the bytes read since a token, and the tokens up to there that
    are not yet emitted.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"no token for the single bytes {missing}")
        self.merges = _Remembered(self._merges)
        self.may_follow = _Remembered(self._may_follow)
        self.pieces = _Remembered(self._piece_ids, LONGEST_REMEMBERED)
        self.split = regex.compile(PIECES).findall
        self._forget()

    @cached_property
    def trie(self) -> dict[int, tuple[int, int | None, bool]]:
        """By node and byte (``node << 8 | byte``): the next node, the token that ends there, and whether longer ones go on."""
        children, token_at = {}, {}
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            token_at[node] = rank
        inner = {step >> 8 for step in children}
        return {step: (node, token_at.get(node), node in inner) for step, node in children.items()}

    def _merges(self, token: int) -> tuple[list[int], list[bytes], list[bytes], bool]:
        """How the bytes of a token merge, always the adjacent pair of lowest rank first.

        Returns the ranks of the merges in order, the first and the last part before
        each of them, and whether the token itself is left.
        """
        rank, data = self.ranks.get, self.bytes_of[token]
        parts = [data[i:i + 1] for i in range(len(data))]
        joins = [rank(a + b, _NO_MERGE) for a, b in zip(parts, parts[1:], strict=False)]
        order, first, last = [], [parts[0]], [parts[-1]]
        while joins and (least := min(joins)) < _NO_MERGE:
            i = joins.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joins[i]
            if i:
                joins[i - 1] = rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(joins):
                joins[i] = rank(parts[i] + parts[i + 1], _NO_MERGE)
            order.append(least)
            first.append(parts[0])
            last.append(parts[-1])
        return [*order, _NO_MERGE], first, last, len(parts) == 1

    def _may_follow(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens stay apart while the merges of both take place by rank.

        Merges on either side of a border don't see each other, so a sequence whose
        neighbours all pass is the encoding of its bytes.
        """
        right, first, _, whole = self.merges[pair[1]]
        if not whole or pair[0] < 0:
            return whole
        left, _, last, _ = self.merges[pair[0]]
        rank, i, j = self.ranks.get, 0, 0
        while True:
            across = rank(last[i] + first[j], _NO_MERGE)
            if across < left[i] and across <= right[j] and across < _NO_MERGE:
                return False
            if left[i] == right[j] == _NO_MERGE:
                return True
            if left[i] <= right[j]:
                i += 1
            else:
                j += 1

    def _forget(self) -> None:
        """Leave only the state at the start of a piece, number 0."""
        self.states = [(-1, ((0, ()),))]
        self.numbers, self.arcs = {self.states[0]: 0}, {}

    def _arc(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after a byte, and the tokens that are certain by then."""
        trie, may_follow = self.trie.get, self.may_follow
        before, hypotheses = self.states[state]
        grown, ended = [], None
        for node, tokens in hypotheses:
            step = trie(node << 8 | byte)
            if step is None:
                continue
            node, token, goes_on = step
            if goes_on:
                grown.append((node, tokens))
            if ended is None and token is not None and may_follow[tokens[-1] if tokens else before, token]:
                ended = (0, (*tokens, token))
        grown.append(ended)
        certain = ()
        if len(grown) == 1:
            certain, grown = ended[1], [(0, ())]
        else:
            # What all hypotheses agree on is certain.
            while grown[0][1] and all(tokens and tokens[0] == grown[0][1][0] for _, tokens in grown):
                certain += grown[0][1][:1]
                grown = [(node, tokens[1:]) for node, tokens in grown]
        # The first hypothesis is the one that can reach back to the emitted token; if
        # it holds tokens of its own, all do, and states need not differ by that token.
        before = -1 if grown[0][1] else certain[-1] if certain else before
        key = before, tuple(grown)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        arc = self.arcs[state << 8 | byte] = self.numbers[key], certain
        return arc

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one piece; a piece that is a token is that token."""
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        if len(self.states) > STATES:
            self._forget()
        out, state, known = [], 0, self.arcs.get
        for byte in data:
            state, certain = known(state << 8 | byte) or self._arc(state, byte)
            if certain:
                out += certain
        return [*out, *self.states[state][1][-1][1]]

    def _piece_ids(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode_stream(self, parts: Iterable[bytes]) -> Iterator[str]:
        """Text of each part of a stream of ids, as far as its characters are whole.

        A character may be spread over several tokens and parts.  The UTF-8 machine
        keeps its first bytes until the rest arrives.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            yield machine.decode(b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())))
        yield machine.decode(b"", final=True)

    def decode(self, ids: bytes) -> str:
        step = 4 * IDS_AT_ONCE
        return "".join(self.decode_stream(ids[i:i + step] for i in range(0, len(ids), step)))


_built: dict[str, ByteTransducer] = {}


def _converted(docs: DataFrame, ranks: dict[bytes, int], source: str, targets: dict[str, str],
               convert: Callable[[ByteTransducer, object], tuple]) -> DataFrame:
    """Add or replace columns (``targets``: name and type) with conversions of another; all rows and other columns stay.

    The rank table (about a megabyte) is sent to each executor once, and a worker
    process keeps what it has compiled for later tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, key = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex
    others = [c for c in docs.columns if c.lower() not in {t.lower() for t in targets}]
    rows = docs.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{source}`").alias("__from"))
    into = [pa.binary() if kind == "binary" else pa.string() for kind in targets.values()]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _built:
            _built.clear()
            _built[key] = ByteTransducer(shared.value)
        machine = _built[key]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                *kept, values = batch.slice(start, ROWS_AT_ONCE).columns
                # The tables hold no cycles, and searching them for some takes a tenth of the time.
                gc.disable()
                try:
                    made = zip(*[convert(machine, x.as_py()) for x in values], strict=True)
                    made = [pa.array(column, kind) for column, kind in zip(made, into, strict=True)]
                finally:
                    gc.enable()
                yield pa.record_batch([*kept, *made], [*others, *targets])

    schema = rows.drop("__from").schema
    for target, kind in targets.items():
        schema = schema.add(target, kind)
    return rows.mapInArrow(mapped, schema)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add each text's token ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens.  Strings that name special tokens are
    ordinary text.  All rows and other columns stay; a column of the new name is replaced.
    """
    return _converted(docs, ranks, text_col, {ids_col: "binary"}, lambda machine, text: (machine.encode(text or ""),))


def decode_texts(docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids; null ids give an empty text."""
    return _converted(docs, ranks, ids_col, {text_col: "string"}, lambda machine, ids: (machine.decode(ids or b""),))


def round_trip(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, decode its ids, and return digests of both.

    One row per input row, null and repeated ids included: the id, ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the decoded text in UTF-8).  Other columns are ignored.

    Both ways are gone in one pass, so that each task keeps one worker and its tables.
    """
    def both_ways(machine: ByteTransducer, text: str | None) -> tuple[bytes, str]:
        ids = machine.encode(text or "")
        return ids, machine.decode(ids)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    decoded = _converted(texts, ranks, "text", {"token_ids": "binary", "decoded": "string"}, both_ways).drop("text")
    return decoded.select(F.col("id").alias(id_col), (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
