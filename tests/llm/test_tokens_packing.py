"""Token counts and packing against the tokenizer on whole texts and a plain best-fit packer."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyframe.llm.packing import TightestFit, best_fit_decreasing, pack
from tallyframe.llm import tokens
from tallyframe.llm.tokens import at_blanks, before_blanks, gathered, token_counts

# Made up for these tests: blanks of all kinds, special strings, accents and other scripts.
TEXTS = [
    None, "", " ", "a", " a b  c\n\n d", "It's the CAT'S  hat, isn't it?", "é è  ê  x  y", "日本 語。 ok　 z",
    "one <|endoftext|> two<|endoftext|>", "é ́x a ́b", "tabs\t and\r\n lines \x0b\x0c x", "ends with blank ", "  starts", "  em  x",
    "end.\nNext line\n\nA, b;c:d! 3.5\n x\n", "é.è ×. ÷, x×.\u00e9\n", "\nx\n", "a.b <|endoftext|>.c\n<|endoftext|>", "...,x", ".", "\n",
    "word " * 3000, "x" * 2000, "1234 56 7,8.9 -- !!", "a b" * 700, "ends with blank ", "\x00 \x7f \x85 b",
    "\n".join("これはペンです。名前、ガ゛。か\u3099、国。。「本」、x。" * 3 for _ in range(40)), "漢字　あ\u2003い 、う 。え\u3000\nお\u2028\nか\n", "ไทย ภาษา\nไทย 😀 😀\n😀", "𠮷。野、家" * 30,
]
WORD, BYTE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, n_tokens string").repartition(3)


def test_counts_equal_whole_text_encoding(documents):
    tokenizer = Tokenizer.from_file(WORD)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(documents, WORD).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(TEXTS)}


def test_pieces_cover_documents_and_fill_sequences_without_gaps(documents):
    tokenizer = Tokenizer.from_file(BYTE)
    rows = pack(documents, BYTE).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 1024)))
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == 1024 for r in own[1:])
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in own]


@pytest.mark.parametrize("chunks", [at_blanks, before_blanks])
def test_text_without_blanks_is_cut_into_short_chunks(chunks):
    data = np.frombuffer("日本語の文です。次の文、続き。\n".encode() * 1000, np.uint8)
    _, edges, bounds = chunks(data, np.array([0, len(data)]))
    assert np.diff(edges).max() < 40
    assert edges[bounds[-1]] == edges[-1]


def test_encoder_forgets_and_still_counts(documents, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 500)
    tokenizer, counter = Tokenizer.from_file(BYTE), tokens.ChunkEncoder(open(BYTE, encoding="utf-8").read(), before_blanks, False)
    for text in [t for t in TEXTS if t] * 2:
        codes, _ = counter.encode(pa.array([text]))
        assert gathered(counter.ids, counter.starts[codes], counter.sizes[codes]).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(counter.chunks) <= 500 + len(text)


def test_empty_table_packs_to_nothing(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert pack(empty, BYTE).count() == token_counts(empty, WORD).count() == 0


def plain_best_fit(lengths, size):
    left = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, free in enumerate(left) if free >= length]
        if fits:
            left[min(fits, key=lambda i: left[i])] -= length
        else:
            left.append(size - length)
    return sorted(left)


@pytest.mark.parametrize("seed", range(8))
def test_histogram_packing_equals_piece_by_piece_best_fit(seed):
    random = np.random.default_rng(seed)
    lengths = random.choice(random.integers(1, 65, 12), 400).tolist()
    places = best_fit_decreasing(Counter(lengths), 64)
    used = Counter()
    for length, n in Counter(lengths).items():
        own = sorted(p for p in places if p[0] == length)
        for rank in range(n):
            _, low, first, each, _ = [p for p in own if p[1] <= rank][-1]
            used[first + (rank - low) // each] += length
    assert sorted(64 - u for u in used.values()) == plain_best_fit(lengths, 64)


def test_tightest_fit_finds_smallest_sufficient_capacity():
    tree = TightestFit(10)
    for capacity in (3, 7, 10):
        tree.add(capacity, 1)
    assert [tree.find(n) for n in (1, 3, 4, 8)] == [3, 3, 7, 10]
    tree.add(10, -1)
    assert tree.find(8) is None
