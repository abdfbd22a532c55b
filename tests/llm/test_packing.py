"""Packing: exact token round trips, gapless sequences and near-optimal counts."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from caseflow.llm.packing import encode_text, load_encoder, pack_counts, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def texts() -> list[str | None]:
    rng = random.Random(3)
    signs = ["a", "Word", "'ll", " ", "  ", "\n", "é", "語", "😀", "123", "...", " ", "́", "<|endoftext|>", "\x00", "ß", "İ"]
    return [None, "", " ", "x " * 5000, "z" * 3000, *("".join(rng.choice(signs) for _ in range(rng.randrange(1, 400))) for _ in range(200))]


def test_encoder_gives_the_file_s_ids(tokenizer):
    encoder = load_encoder(FILE)
    for text in [*texts()[1:], "a <|endoftext|> b", "<|endoftext|><|endoftext|>\n", "<|endoftext|", "  <|endoftext|>  x"]:
        assert encoder.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode("a <|endoftext|> b", allowed_special="all").count(50256) == 1


def test_very_long_texts_get_the_file_s_ids(spark, tokenizer):
    long = ["a" + " " * 2_000_000 + "b", "\n" * 1_500_000, "z" * 300_000]
    for text in long:
        assert encode_text(text, FILE) == tokenizer.encode(text, add_special_tokens=False).ids
    df = spark.createDataFrame([*enumerate(long)], "doc_id long, text string")
    ids = defaultdict(list)
    for r in pack_documents(df, FILE).orderBy("doc_id", "piece").collect():
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for k, t in enumerate(long)}


def least(lengths: list[int], capacity: int) -> int:
    """Sequences that any packing needs (Martello and Toth's bound L2).

    Pieces over half the capacity never share a sequence, and smaller ones must
    fit beside them; for each k, pieces below k are left out and those above
    capacity - k stand alone.
    """
    best = 0
    for k in range(capacity // 2 + 1):
        large = [n for n in lengths if 2 * n > capacity]
        room = sum(capacity - n for n in large if n <= capacity - k)
        small = sum(n for n in lengths if k <= n and 2 * n <= capacity)
        best = max(best, len(large) + max(0, -((room - small) // capacity)))
    return best


def test_round_trip_and_gapless_sequences(spark, tokenizer):
    docs = [(k, t, -1) for k, t in enumerate(texts())] + [(7, "twice", 0), (7, "twice", 0), (None, "no id", 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, length long").repartition(6)
    rows = pack_documents(df, FILE, capacity=64).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 64 and zlib.crc32(r.ids) == r.ids_crc32
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, ids))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    for doc_id, text, _ in docs[:7] + docs[8:-3]:
        got = sorted(pieces[doc_id])
        assert [p[0] for p in got] == list(range(len(got)))
        assert all(len(p[2]) == 64 for p in got[1:])
        assert [i for p in got for i in p[2]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert len(pieces[None]) == 1
    assert len(places) <= least([r.length for r in rows], 64) + 1
    assert pack_documents(df.limit(0), FILE).count() == 0


def fewest(items: list[int], capacity: int) -> int:
    """The optimum, by trying every sequence for every piece."""
    best = len(items)

    def go(k: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(items):
            best = len(rooms)
            return
        for j, room in enumerate(rooms):
            if room >= items[k] and room not in rooms[:j]:
                go(k + 1, (*rooms[:j], room - items[k], *rooms[j + 1 :]))
        go(k + 1, (*rooms, capacity - items[k]))

    go(0, ())
    return best


def test_layouts_hold_every_piece_and_stay_near_the_optimum():
    rng = random.Random(9)
    extra = 0
    for _ in range(150):
        items = sorted((rng.randrange(1, 21) for _ in range(rng.randrange(1, 11))), reverse=True)
        layouts = pack_counts({k: items.count(k) for k in set(items)}, 20)
        assert sorted(k for n, held in layouts for k, each in held for _ in range(n * each)) == sorted(items)
        assert all(sum(k * each for k, each in held) <= 20 for _, held in layouts)
        extra += sum(n for n, _ in layouts) - fewest(items, 20)
    assert extra <= 3
    big = pack_counts({k: 10**9 + k for k in range(1, 1025)}, 1024)
    assert len(big) < 20_000, "the number of layouts doesn't grow with the documents"
