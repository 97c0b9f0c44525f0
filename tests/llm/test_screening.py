"""Toxicity, decontamination, pseudonyms and the secret scan on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from cohortflow.llm import decontamination as dc, pii, secret_scan, toxicity
from cohortflow.llm.vocabulary import tokenizer_file


def test_grammar_weighs_clauses_by_context():
    grammar = toxicity.Grammar({"fool": 4.0}, -3.0, 3.0)
    plain, at_target = grammar.total("What a fool."), grammar.total("You fool.")
    assert grammar.total("Not a fool.") < plain < at_target
    assert grammar.total("He said fool.") < plain
    assert grammar.total("I will kill you") > 0 and grammar.total("I kill time") == 0
    stem = toxicity.Grammar({}, -3.0, 3.0, {"fool": 4.0})
    assert stem.total("A foolish and foolhardy one") == 8 and stem.total("unfooled") == 0
    assert grammar.total(None) == grammar.total("") == grammar.total("foolproof") == 0


def test_scores_on_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = toxicity.scored_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held = rows.join(labels, "doc_id").where("held_out").collect()
    assert rows.where("score is null or score < 0 or score > 1").isEmpty()
    assert not [r for r in held if r["predicted"] and not r["toxic"]]
    assert sum(r["predicted"] for r in held) > 0.5 * sum(r["toxic"] for r in held)


def test_insults_of_a_small_language_are_learned_among_many_toxic_texts(spark):
    # Made-up words; "zwonk" stands in about 2 % of the toxic texts and "blargh" in the others.
    rng = random.Random(2)
    text = lambda end: " ".join("".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(12)) + end
    rows = [(i, text(" zwonk" if i % 60 == 0 else " blargh"), 1) for i in range(1500)] + [(i, text(""), 0) for i in range(1500, 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert grammar.insult("zwonk") > 0 and grammar.insult("blargh") > 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "idiot"), (2, None)], "doc_id long, text string")
    grammar = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r[0] < 0.3 for r in docs.select(toxicity.score(grammar, F.col("text"))).collect())


def test_contamination_matches_brute_force(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi"
    benchmark = [(1, item), (10, "Short item here"), (2, None), (3, "..."), (4, item)]
    texts = [
        f"Before it, {item.upper()} and after.", item[:40], "a short ITEM, here! and on", None, "", "...",
        " ".join(["word"] * 400) + " " + item, "short item here " * 3, item, item,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    found = re.compile(r"[a-z0-9]+").findall
    windows = {}
    for item_id, text in benchmark:
        own = found((text or "").lower())
        for k in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[k : k + 13]), set()).add(str(item_id))
    want = {}
    for i, text in enumerate(texts):
        own, hit, items = found((text or "").lower()), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    items |= ids
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[i] = (i, len(own), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(own))
    rows = dc.contamination(docs, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {r["doc_id"]: tuple(r) for r in rows} == want
    empty = spark.createDataFrame([], "item_id long, text string")
    assert dc.contamination(docs, empty).where("n_hit > 0 or contaminated").isEmpty()


def test_pseudonyms_keep_format_and_links(spark):
    # All values are made up for this test.
    values = ["4111111111111111", "4111 1111 1111 1111", "1999-12-31", "10.20.30.255", "+1 (212) 555-0100", "123-45-6789", "jo.doe@example.org"]
    texts = [f"Before {v}, after" for v in values] + [None, "", "No numbers: 12, 3.14, 2024", "999.1.1.1", " ".join(values) + "!"]
    docs = spark.createDataFrame([(i, t, 0, "q") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, _text string")
    rows = {r["doc_id"]: r for r in pii.pseudonymize(docs, "key").collect()}
    new = [rows[i]["text"].removeprefix("Before ").removesuffix(", after") for i in range(len(values))]
    assert rows[len(texts) - 1]["text"] == " ".join(new) + "!" and rows[len(texts) - 1]["n_replaced"] == len(values)
    for old, own in list(zip(values, new, strict=True))[:-1]:
        assert own != old and re.sub(r"\d", "0", own.split(".")[0] if old.count(".") == 3 else own) != ""
        if old.count(".") != 3:
            assert re.sub(r"\d", "0", own) == re.sub(r"\d", "0", old)
    luhn = lambda n: sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(n))) % 10
    assert luhn(new[0]) == 0 and new[1].replace(" ", "") == new[0]
    assert [rows[len(values) + i]["text"] for i in range(4)] == texts[len(values) : len(values) + 4]
    assert pii.pseudonymize(docs, "another").where(F.col("doc_id") == 0).first()["text"] != rows[0]["text"]


def test_pseudonyms_of_values_in_other_written_forms(spark):
    # All values are made up for this test.
    phones = [
        "+33 6 12 34 56 78", "+33612345678", "0033 6 12 34 56 78", "+61 2 5550 0123", "+49 (0)30 1234567", "+34 612 345 678", "06 12 34 56 78", "06.12.34.56.78",
        "0612345678", "(555)123-4567", "555-123-4567", "030 12345678", "0151/23456789", "(030) 123456", "020 7946 0958", "612 34 56 78", "91 123 45 67",
    ]
    dates = ["31.12.1999", "12/31/1999", "31/12/1999", "5.6.1999", "05/06/1999", "1999/12/31", "31-12-1999", "31.12.99", "12/31/99", "1999-12-31"]
    values = [*phones, *dates, "3782 822463 10005", "3782-822463-10005"]
    kept = ["version 1.2.3", "10.5.2", "1,234,567", "ISBN 0306406152", "99.99.1999", "3.14", "12.345.678", "pages 10-12", "5/6", "a/2020/12/31/b"]
    docs = spark.createDataFrame(list(enumerate([f"x {v}, y" for v in values] + kept)), "doc_id long, text string")
    rows = [r for r in pii.pseudonymize(docs, "key").orderBy("doc_id").collect()]
    new = [r["text"].removeprefix("x ").removesuffix(", y") for r in rows]
    assert new[len(values) :] == kept
    assert [v for v, own, r in zip(values, new, rows) if own == v or r["n_replaced"] != 1] == []
    shape = lambda text: re.sub(r"\d", "0", text)
    assert [v for v, own in zip(values, new) if shape(own) != shape(v) and v != "5.6.1999"] == []
    by = dict(zip(values, new))
    day, month, year = by["31.12.1999"].split(".")
    assert by["12/31/1999"] == f"{month}/{day}/{year}" and by["1999-12-31"] == f"{year}-{month}-{day}" and int(day) > 12
    assert by["+33 6 12 34 56 78"].startswith("+33 ") and by["06 12 34 56 78"].startswith("0")


def test_numbers_that_name_nobody_stay(spark):
    # All values are made up for this test.
    kept = [
        "750 000 000 habitants", "ISBN 9780306406157", "4006381333931", "1704067200000", "release 10.04.12", "pages 612-613-614", "order 4000123412341235",
        "7068516892505468",
    ]
    replaced = ["Tel. 612 345 678", "born 10.04.12", "4111111111111111", "4111 1111 1111 1111"]
    docs = spark.createDataFrame([(i, v, 7) for i, v in enumerate(kept + replaced)], "doc_id long, text string, _rebuilt int")
    rows = pii.pseudonymize(docs, "key").orderBy("doc_id").collect()
    assert [r["text"] for r in rows[: len(kept)]] == kept
    assert [r["n_replaced"] for r in rows] == [0] * len(kept) + [1] * len(replaced)
    assert all(r["text"] != v for r, v in zip(rows[len(kept) :], replaced)) and rows[0]["_rebuilt"] == 7


def test_very_long_repetitions_pass_through_every_pattern(spark):
    # Made-up texts that repeat what the patterns repeat.
    units = ["a@b" + ".c" * 5000, "a." * 5000 + "@", "a@" * 5000, "a@b-" * 5000, "1" * 20000, "1 " * 9000, "12." * 9000, "1.2.3.4." * 4000, "2020-" * 5000]
    units += ["+1 " * 5000, "06 12 " * 5000, "(030) " * 5000, "4111 " * 5000, "31/12/" * 5000, "tel " * 5000, "612 " * 9000, "0" * 20000, "é@" * 5000]
    docs = spark.createDataFrame(list(enumerate(units)), "doc_id long, text string")
    rows = pii.pseudonymize(docs, "key").orderBy("doc_id").collect()
    assert len(rows) == len(units) and rows[0]["text"].endswith("@b" + ".c" * 5000) and rows[0]["n_replaced"] == 1


def test_dates_never_share_a_pseudonym(spark):
    days = spark.range(3000).select(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    forms = [days.select(F.date_format("day", form).alias("old")) for form in ("dd/MM/yyyy", "MM/dd/yyyy")]
    moved = forms[0].union(forms[1]).distinct().select("old", pii.pseudonym(F.col("old"), "key").alias("new"))
    assert moved.count() == moved.select("new").distinct().count()


def test_feistel_is_a_permutation(spark):
    side = lambda n: F.lit(n).cast("long")
    pairs = spark.range(35).select(pii.feistel(F.floor(F.col("id") / 7), F.col("id") % 7, side(5), side(7), "key", "test").alias("p"))
    assert sorted(tuple(r["p"]) for r in pairs.collect()) == [(a, b) for a in range(5) for b in range(7)]


def test_forest_tells_secrets_from_look_alikes(spark):
    # Made-up keys and look-alikes.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(120)]
    findings = [(k, 'token = "', '"', 1) for k in keys[:60]] + [(k, "commit ", " ", 0) for k in keys[60:]]
    findings += [("documentation" + "station" * (i % 3 + 1), " ", " ", 0) for i in range(60)]
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    model = secret_scan.fit(spark.createDataFrame(findings, "value string, before string, after string, label int"), ranks)
    secret = hashlib.sha1(b"held out").hexdigest()
    texts = [f'set token = "{secret}" now', f"see commit {secret} now", "internationalization everywhere", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.scan_for_secrets(docs, model, ranks).collect()
    assert [(r["doc_id"], r["start"], r["length"]) for r in found] == [(0, 13, 40)]


def test_candidates_include_bare_assignments_and_long_values():
    # Made-up values.
    long = "a1B2" * 200
    text = f"API_KEY_OF_THE_SERVICE=abcdef0123456789abcd\nkey: {long}, x=short"
    assert [m[0] for m in secret_scan.CANDIDATE.finditer(text)] == ["abcdef0123456789abcd", long]


def test_candidates_include_short_and_unusual_values_of_credentials():
    # Made-up credentials.
    texts = {
        'password = "hunter2!"': "hunter2!", "PWD=p@ss#1$%": "p@ss#1$%", '{"db_password": "a b\\"c", "x": 1}': 'a b\\"c', "Kennwort: Xy7!kq, danach": "Xy7!kq",
        "https://example.org/?token=ab12&page=3": "ab12", "mot de passe : 'été#9'": "été#9",
    }
    for text, value in texts.items():
        assert value in [text[start:end] for start, end in secret_scan.places(text)], text
    assert secret_scan.places("The password was changed. x = 3, page: 12") == secret_scan.places("token =") == []
