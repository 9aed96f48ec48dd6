"""The byte transducer against the tiktoken library and on a vocabulary small enough to check by hand."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from civicspark.llm import transducer

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def ids(machine, text):
    return np.frombuffer(machine.encode(text), "<u4").tolist()


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def both(request):
    ranks = transducer.read_ranks(os.path.join(FOLDER, request.param))
    return transducer.ByteTransducer(ranks), tiktoken.Encoding("own", pat_str=transducer.PIECES, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(both):
    machine, library = both
    rng = random.Random(4)
    texts = ["", " ", "\n\n  a", "don't DON'T", "<|endoftext|>", "a" * 5000, " " * 3000, "漢字かな" * 500, "é‍👩‍🚀"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80)))
              for letters in ("ab", "the ing", "\n\t \r", "é漢ü ", "0123", "-=*", "aeiounrst") for _ in range(200)]
    texts += ["".join(map(chr, range(start, start + 64))) for start in range(0, 0x20000, 64) if not 0xD800 <= start < 0xE000]
    for text in texts:
        assert ids(machine, text) == library.encode_ordinary(text)
        assert machine.decode(machine.encode(text)) == text


def test_tables_that_start_anew_change_nothing(both, monkeypatch):
    machine, library = transducer.ByteTransducer(both[0].ranks), both[1]
    monkeypatch.setattr(transducer, "REMEMBERED", 5)
    monkeypatch.setattr(transducer, "STATES", 5)
    text = "several unusualwordings, unusualwordings again; " * 3
    assert ids(machine, text) == library.encode_ordinary(text)


def test_tokens_leave_after_bounded_lookahead():
    singles = {bytes([b]): b for b in range(256)}
    machine = transducer.ByteTransducer(singles | {b"ab": 256, b"abab": 257, b"bc": 258})
    assert machine.encode_piece(b"ababc") == [257, 99]
    assert machine.encode_piece(b"xbcab") == [120, 258, 256]
    machine.encode_piece(b"ab" * 1000)
    assert max(len(tokens) for _, held in machine.states for _, tokens in held) <= 3


def test_characters_spread_over_parts_of_a_stream(both):
    machine, _ = both
    text = "a漢👩é"
    single = [np.array([machine.ranks[bytes([b])]], "<u4").tobytes() for b in text.encode()]
    parts = list(machine.decode_stream(single))
    assert "".join(parts) == text
    assert all(part in ("", *text) for part in parts)
    assert "".join(machine.decode_stream(single[1:3])) == "�"


def test_digests_of_odd_rows(spark, both):
    machine, library = both
    rows = [(1, "one two", 5), (1, "one two", 5), (None, "x" * 20000, 5), (2, None, 5), (3, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    found = transducer.round_trip(docs, machine.ranks).collect()
    expected = []
    for i, text, _ in rows:
        encoded = np.array(library.encode_ordinary(text or ""), "<u4").tobytes()
        expected.append((i, len(encoded) // 4, hashlib.sha256(encoded).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert transducer.round_trip(docs.limit(0), machine.ranks).count() == 0


def test_round_trip_takes_one_worker_a_task(spark):
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256}
    made = transducer.round_trip(spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string"), ranks)
    assert made._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [(r.n_tokens, r.decoded_sha256) for r in made.orderBy("doc_id").collect()] == [
        (2, hashlib.sha256(b"abc").hexdigest()), (0, hashlib.sha256(b"").hexdigest())]
