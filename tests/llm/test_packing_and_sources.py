"""Packing, WARC archives and vector search: round trips and brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortflow.llm import packing, vector_search as vs, warc


def test_word_tokenizer_equals_the_plain_one():
    tokenizer = packing.WordTokenizer(packing.default_vocabulary())
    rng = random.Random(2)
    for _ in range(400):
        text = "".join(rng.choice(["a", "The", "é", " ", " ", "  ", "\n", "\t", "12", "!?", "'s", " ", "日本"]) for _ in range(rng.randint(0, 25)))
        assert tokenizer.ids(text) == array("I", tokenizer._encoding.encode_ordinary(text)).tobytes(), text


def test_ids_equal_those_of_the_tokenizers_library():
    plain, marked = (packing.WordTokenizer(packing.default_vocabulary(), plain=p) for p in (True, False))
    library = Tokenizer.from_file(packing.default_vocabulary())
    rng = random.Random(3)
    pieces = ["<|endoftext|>", "<|endoftext", "|>", "a", "The", "é", " ", "  ", "\n", "12", "!?", "'s", "日本", "\u00a0", "\u200b"]
    texts = ["", "<|endoftext|>", " <|endoftext|> x", *("".join(rng.choice(pieces) for _ in range(rng.randint(0, 20))) for _ in range(2000))]
    for tokenizer, as_text in ((plain, True), (marked, False)):
        library.encode_special_tokens = as_text
        for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
            assert np.frombuffer(tokenizer.ids(text), "<u4").tolist() == want.ids, text


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(4)
    texts = [None, "", *(" ".join(rng.choice(["one", "two", "three"]) for _ in range(rng.randint(1, 150))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, part int").repartition(4)
    rows = packing.pack(docs, packing.default_vocabulary(), 64, keep_ids=True).collect()
    tokenizer = packing.WordTokenizer(packing.default_vocabulary())
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        by_doc[r["doc_id"]] = by_doc.get(r["doc_id"], b"") + bytes(r["ids"])
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and len(r["ids"]) == 4 * r["length"]
    assert by_doc == {i: tokenizer.ids(t or "") + array("I", [packing.END_OF_TEXT]).tobytes() for i, t in enumerate(texts)}
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_sequence) <= 1.03 * sum(r["length"] for r in rows) / 64 + 1


def test_archives_round_trip(spark, scratch_dir):
    long = "é<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 90
    pages = [(1, "http://a.example/", long), (2, None, long), (3, "u", None), (4, "u v\n", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", long), (8, "u", long + "!")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    for chunk in (1000, warc.CHUNK):
        warc.write_archives(df, f"{scratch_dir}/{chunk}", chunk)
        got = {r["page_id"]: tuple(r)[1:] for r in warc.read_archives(spark, f"{scratch_dir}/{chunk}").collect()}
        for page_id, _, html in pages:
            data = (html or "").encode()
            revisit = page_id in (1, 2)
            assert got[page_id] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None)


def test_products_from_packed_bits_stay_within_their_bound():
    rng = np.random.default_rng(8)
    for n in (1, 3, 64, 70):
        plus, query = rng.standard_normal((200, n)) > 0, rng.standard_normal(n)
        found, bound = vs.sign_products(vs.packed(plus), query)
        assert np.abs(found - (plus * 2.0 - 1) @ query).max() <= bound + 1e-9


@pytest.mark.parametrize("in_block, together", [(2048, 64), (7, 1)])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, in_block, together):
    monkeypatch.setattr(vs, "QUERIES", in_block)
    monkeypatch.setattr(vs, "TOGETHER", together)
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((600, 24))
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None, *[1.0] * 23]), (1004, [1.0, 2.0]), (1005, [])]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, vector array<double>, n int").repartition(3)
    found = {}
    queries = df.where("vec_id % 20 = 0")
    for r in vs.search(vs.build_index(df), queries.union(queries)).collect():  # each query repeated
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert len(found) == 30
    for query, near in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(600), distance))[:10]
        assert [near[k][0] for k in range(1, 11)] == best.tolist()
