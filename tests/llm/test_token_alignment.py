"""Token alignment against a plain comparison of all token ranges, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from cohortflow.llm import token_alignment as ta
from cohortflow.llm.vocabulary import byte_alphabet, tokenizer_file

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain_links(texts):
    """For each text (A ids, B ids, groups as text, links), or None where a tokenizer changes it."""
    library = Tokenizer.from_file(tokenizer_file(FILES[0]))
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))
    alphabet = byte_alphabet()

    def piece_bytes(n):
        piece = model.id_to_piece(n)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(n) else piece.replace("▁", " ").encode()

    for text in texts:
        if not text:
            yield None
            continue
        sides = []
        for ids, of in ((library.encode(f" {text}", add_special_tokens=False).ids, lambda n: bytes(alphabet[c] for c in library.id_to_token(n))), (model.encode(text), piece_bytes)):
            at, spans = 0, []
            for n in ids:
                spans.append((n, at, at + len(of(n))))
                at = spans[-1][2]
            sides.append((spans, b"".join(map(of, ids))))
        (a, joined_a), (b, joined_b) = sides
        if not joined_a == joined_b == f" {text}".encode():
            yield None
            continue
        ends = sorted({end for *_, end in a} & {end for *_, end in b})
        inside = lambda spans, low, high: ",".join(str(n) for n, start, end in spans if low <= start and end <= high)
        groups = ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *ends], ends))
        yield a, b, groups, [(m, n) for m, s, e in a for n, t, f in b if s < f and t < e]


def test_alignment_equals_a_comparison_of_all_ranges(spark):
    rng = random.Random(4)
    words = ["the", "Tokenizer", "straße", "naïve", "日本語", "1234567", "hyper-parameter", "a\nb", "<|endoftext|>", "</s>", "<0x41>", " ", "  x", "\t", "x" * 90, "don't", "🙂"]
    texts = [None, "", " ", "▁", "a ▁ b", *(" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(60))]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(4)
    got = {r["doc_id"]: r for r in ta.alignment(docs, *map(tokenizer_file, FILES)).collect()}
    plain = list(plain_links(texts))
    n_docs = Counter(pair for found in plain if found for pair in set(found[3]))
    most = Counter()
    for (a, _), n in n_docs.items():
        most[a] = max(most[a], n)
    assert sum(found is not None for found in plain) > 50 and len(got) == len(texts)
    for i, found in enumerate(plain):
        if found is None:
            want = (i, 0, 0, 0, 0, 0, 0, "")
        else:
            a, b, groups, links = found
            best = sum(n_docs[pair] == most[pair[0]] for pair in links)
            want = (i, len(a), len(b), groups.count(";") + 1, len(links), best, sum(n_docs[pair] for pair in links), hashlib.sha256(groups.encode()).hexdigest())
        assert tuple(got[i]) == want, texts[i]


def test_no_documents_give_no_rows(spark):
    assert ta.alignment(spark.createDataFrame([], "doc_id long, text string"), *map(tokenizer_file, FILES)).count() == 0
