"""Byte-pair encoding and decoding with exact ids, by dynamic programming.

Every prefix of a piece of text has one encoding, so it has one last token.  An
automaton lists the tokens that end at each byte; the one that can stand next to
the last token of what precedes it is stored, and back-pointers give the ids.
No merge is ever replayed over the text.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.session import ship_package

#: Contractions, then letters, numbers and symbols with at most one space before, then white space.
SPLIT = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces and token pairs that one worker remembers.
REMEMBERED = 200_000
#: Rows converted at a time, so that a worker holds few texts and ids at once.
ROWS_AT_ONCE = 250


def _byte_letters() -> dict[str, int]:
    """The printable letter by which vocabulary files write each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Remembered(dict):
    """Results of a function by argument; starts anew when it is full."""

    def __init__(self, of):
        super().__init__()
        self.of = of

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self.of(key)
        return value


class BytePairCodec:
    """Encoder and decoder for the text of a byte-level tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters, ids = _byte_letters(), spec["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items()
                         if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.joined, self.halves, rank = {}, {}, {}
        for place, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            whole = ids[left + right]
            self.joined[ids[left], ids[right]], self.halves[whole], rank[whole] = whole, (ids[left], ids[right]), place
        if any(i not in self.halves and len(self.bytes_of[i]) > 1 for i in ids.values() if i not in self.special.values()):
            raise ValueError("the vocabulary holds tokens that no merge makes")
        self.rank = rank
        self.fits = _Remembered(lambda pair: self._stable(pair >> 32, pair & 0xFFFFFFFF))
        self.pieces = _Remembered(lambda piece: np.array(self.encode_piece(piece.encode()), "<u4").tobytes())
        marks = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self.split = regex.compile(SPLIT).findall

    @cached_property
    def ending(self) -> ahocorasick.Automaton:
        """Finds the tokens that end at each byte, the longest first."""
        found = ahocorasick.Automaton()
        for i, token in self.bytes_of.items():
            if i in self.halves and self._stable(*self.halves[i], self.rank[i]) or len(token) == 1:
                found.add_word(token.decode("latin-1"), (i, len(token)))
        found.make_automaton()
        return found

    def _stable(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether no merge joins the neighbours a and b while they are being built.

        Undo the later merge of the two, again and again.  At each step the tokens
        at the border existed up to rank ``before``; a merge of the two below that
        would have come first.  Of equal merges the left one comes first.
        """
        joined, halves, rank = self.joined, self.halves, self.rank
        while True:
            whole = joined.get((a, b))
            if whole is not None and rank[whole] < before:
                return False
            made_a, made_b = rank.get(a, -1), rank.get(b, -1)
            if made_a == made_b == -1:
                return True
            if made_a > made_b:
                before, a = made_a, halves[a][1]
            else:
                before, b = made_b + 1, halves[b][0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece: the last token of every prefix, then the way back."""
        last, size, fits, done = [-1] * (len(piece) + 1), [0] * (len(piece) + 1), self.fits, 0
        for end, (token, length) in self.ending.iter(piece.decode("latin-1")):
            end += 1
            if end != done:
                start = end - length
                if not start or fits[last[start] << 32 | token]:
                    last[end], size[end], done = token, length, end
        out, end = [], len(piece)
        while end:
            out.append(last[end])
            end -= size[end]
        return out[::-1]

    def encode(self, text: str, special: bool = True) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; without ``special``, all is ordinary text."""
        ids = self.pieces.__getitem__
        if not special or self.marks is None or not self.marks.search(text):
            return b"".join(map(ids, self.split(text)))
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special
                        else b"".join(map(ids, self.split(part))) for part in self.marks.split(text))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


_codecs: dict[str, BytePairCodec] = {}


def _codec(definition: str) -> BytePairCodec:
    """One codec a worker process and tokenizer."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = BytePairCodec(definition)
    return _codecs[key]


def _shared(spark, tokenizer_file: str) -> Broadcast:
    """The tokenizer file's text (a few megabytes), read once on the driver."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids",
                     special: bool = True) -> DataFrame:
    """Add the token ids of each text as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens.  A special token's string in a text gives
    that token, or without ``special`` the ids of its letters, so that a separator
    put between documents stands nowhere else.  All rows and other columns stay; a column of the new name is replaced.
    """
    return _mapped(docs, tokenizer_file, text_col, ids_col, "binary",
                   lambda codec, text: codec.encode(text or "", special))


def decode_documents(docs: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids; null ids give an empty text."""
    return _mapped(docs, tokenizer_file, ids_col, text_col, "string",
                   lambda codec, ids: codec.decode(ids or b""))


def _mapped(docs: DataFrame, tokenizer_file: str, source: str, target: str, kind: str, convert) -> DataFrame:
    ship_package(docs.sparkSession)
    definition = _shared(docs.sparkSession, tokenizer_file)
    kept = [c for c in docs.columns if c.lower() != target.lower() or c == source]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = pa.array([convert(codec, x.as_py()) for x in part.column(part.num_columns - 1)],
                                pa.binary() if kind == "binary" else pa.string())
                yield pa.record_batch([*part.columns[:-1], made], [*part.schema.names[:-1], target])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept if c != target], F.col(f"`{source}`").alias("__from"))
    schema = rows.drop("__from").schema.add(target, kind)
    return rows.mapInArrow(mapped, schema)


def round_trip(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, decode its ids, and return digests of both.

    One row per input row: the id, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded
    text in UTF-8).
    """
    encoded = encode_documents(docs.select(F.col(id_col), F.col(text_col).alias("text")), tokenizer_file)
    decoded = decode_documents(encoded.drop("text"), tokenizer_file)
    return decoded.select(id_col, (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
