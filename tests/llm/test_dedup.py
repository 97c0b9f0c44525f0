"""Deduplication operators against brute force, on made-up texts with odd rows."""

from __future__ import annotations

import random

import pytest

from cohortflow.llm import near_duplicates as nd, repeated_lines as rl, repeated_substrings as rs

SCHEMA = "doc_id long, text string, n_words string, block string, component string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, empty, null, short and long ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    base = [" ".join(word() for _ in range(rng.randint(5, 120))) + "." for _ in range(40)]
    shared = " ".join(word() for _ in range(60)) + "."
    rows = [*base, None, "", " \n ", "one", "one two", "one  TWO", base[0], base[0], "x" * 300, "x" * 300]
    for text in base[:15]:
        words = text.split()
        words[rng.randrange(len(words))] = word()
        rows.append(" ".join(words))
    rows += [f"{a}\n{shared}\n{b}" for a, b in zip(base[20:26], base[26:32], strict=True)]
    rows.append(" ".join(word() for _ in range(20_000)))
    rng.shuffle(rows)
    return dict(enumerate(rows, 100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in texts.items()], SCHEMA).repartition(5)


def kept_bytes(texts: dict[int, str | None]) -> dict[int, bytes]:
    """What no 50-byte string of an earlier document covers."""
    seen, want = {}, {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        for i, window in enumerate(windows):
            if window in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(dict.fromkeys(windows))
        want[doc_id] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    return want


def test_substrings_match_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(rs, "BLOCK_BYTES", 20_000)  # several blocks
    rows = rs.without_repeated_substrings(docs).collect()
    assert {r["doc_id"]: bytes(r["text"]) for r in rows} == kept_bytes(texts)
    assert all(r["n_bytes"] - sum(x["length"] for x in r["removed"]) == len(r["text"]) for r in rows)


def test_repeating_patterns_that_start_elsewhere_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(rs, "BLOCK_BYTES", 400)
    rng = random.Random(8)
    texts = {}
    for unit in ("*-", "abc", "= =", "0123456", "é-"):
        for _ in range(9):
            start, n = rng.randrange(len(unit)), rng.randint(49, 130)
            texts[len(texts)] = rng.choice(["", "x", "head of a text. "]) + (unit * 140)[start : start + n] + rng.choice(["", "y"])
    rows = rs.without_repeated_substrings(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: bytes(r["text"]) for r in rows} == kept_bytes(texts)


@pytest.mark.parametrize(("n_words", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, texts, n_words, percent):
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + n_words]) for i in range(max(1, len(words) - n_words + 1))} if words else set()
    component = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    component[a] = component[b] = min(component[a], component[b])
    rows = nd.near_duplicates(docs, n_words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()
    }


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 7)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words[:k], f"new{i}", *words[k + 1 :]])) for i, k in enumerate(rng.choices(range(100), k=60))]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r["component_id"] for r in found.collect()} == {0}


def test_a_chain_across_blocks_hangs_together(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 7)
    words = [f"w{i}" for i in range(260)]
    # each text shares most shingles with the next, and few with the first
    rows = [(i, " ".join(words[4 * i : 4 * i + 100])) for i in range(40)]
    rows += [(100 + i, f"{text} end{i}") for i, text in rows]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    sets = {i: {tuple(text.split()[k : k + 3]) for k in range(max(1, len(text.split()) - 2))} for i, text in rows}
    component = {i: i for i in sets}
    for _ in rows:
        for a in sets:
            for b in sets:
                if a < b and component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert {r["doc_id"]: r["component_id"] for r in found} == component


def test_copies_grow_with_the_group(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 7)
    sent, compare = [], nd._comparisons

    def counted(docs, places, *rest):
        sent[-1] += places.selectExpr("sum(size(places))").first()[0] or 0
        return compare(docs, places, *rest)

    monkeypatch.setattr(nd, "_comparisons", counted)
    words = [f"w{i}" for i in range(400)]
    for n in (60, 120, 240):
        sent.append(0)
        rows = [(i, " ".join([*words[:i], f"new{i}", *words[i + 1 :]])) for i in range(n)]
        assert {r["component_id"] for r in nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()} == {0}
    assert sent[1] < 2.6 * sent[0] and sent[2] < 2.6 * sent[1]


def test_texts_are_joined_once_and_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 7)
    plans, save = {}, nd.saved

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().toString()
        return save(df, name)

    monkeypatch.setattr(nd, "saved", noted)
    words = [f"w{i}" for i in range(260)]
    rows = [(i, " ".join(words[4 * i : 4 * i + 100])) for i in range(40)]
    nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert "later-links" in plans
    assert [name for name, plan in plans.items() if "text#" in plan and "Join" in plan] == ["shingle-sets"]
    assert "SortMergeJoin" in plans["shingle-sets"] and "BroadcastHashJoin" not in plans["shingle-sets"]


def test_estimates_lie_near_the_similarity():
    rng = random.Random(1)
    for share in (0.5, 0.8, 0.95):
        common, own = int(1000 * share), 1000 - int(1000 * share)
        shingler = nd.Shingler(1)
        make = lambda tag: " ".join([*(f"c{i}" for i in range(common)), *(f"{tag}{i}" for i in range(own))])
        a, b = shingler(make(f"a{rng.random()}")), shingler(make(f"b{rng.random()}"))
        sizes = [nd.np.array([float(len(x))]) for x in (a, b)]
        got = nd.estimated_similarity(nd.sketch(a)[None], nd.sketch(b)[None], *sizes)[0]
        assert abs(got - common / (common + 2 * own)) < 0.13


def test_repeated_sentences_keep_their_first_place(spark):
    rows = [
        (2, "A line that is said once more here.\nShort one.\nSomething else that only this text has."),
        (1, "A line that is said once more here. And one more sentence of its own."),
        (3, None), (4, ""), (5, "a LINE that is said, once more here!"),
    ]
    got = {r["doc_id"]: r for r in rl.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["text"] == rows[1][1] and got[1]["n_removed"] == 0
    assert got[2]["text"] == "Short one.\nSomething else that only this text has."
    assert [tuple(x) for x in got[2]["removed"]] == [(0, 36)]
    assert got[3]["text"] is None and got[4]["text"] == "" and got[5]["text"] == ""


def test_texts_under_one_id_lose_only_what_repeats(spark):
    rng = random.Random(9)
    pool = [f"{' '.join(rng.choice(['red', 'blue', 'tall', 'old', 'new', 'calm', 'loud']) for _ in range(7))} number {i}." for i in range(30)]
    rows = [(rng.randrange(8), " ".join(rng.choices(pool, k=rng.randint(1, 6)))) for _ in range(24)]
    rows += [(3, None), (3, ""), (None, pool[0]), *rows[:2]]
    result = rl.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(result) == len(rows)
    sentences = lambda text: [s.strip() + "." for s in (text or "").split(".") if s.strip()]
    used = {s for i, text in rows if i is not None for s in sentences(text)}
    left = [s for r in {(r["doc_id"], r["text"]) for r in result if r["doc_id"] is not None} for s in sentences(r[1])]
    assert sorted(left) == sorted(used)  # every sentence is kept at exactly one place


def test_repeated_blocks_of_short_lines_are_removed(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    lines = lambda n: "".join(" ".join(word() for _ in range(rng.randint(1, 4))) + "\n" for _ in range(n))
    table = lambda n: "".join(f"| {word()} | {word()} |\n" for _ in range(n))
    for block in (lines(60), table(60)):
        rows = [(i, lines(5 + i) + block + lines(9 - i)) for i in range(3)]
        got = {r["doc_id"]: r for r in rl.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got[0]["text"] == rows[0][1]
        for i in (1, 2):
            own = len(rows[i][1]) - len(block)
            assert own <= len(got[i]["text"]) < own + 0.4 * len(block)


def test_short_sentences_go_with_the_repeated_one_before(spark):
    long = "A line that is said once more here.\n"
    rows = [(1, f"{long}Quite so.\nThe first text goes on like this."), (2, f"{long}Quite so.\nThe second one has another end."), (3, f"{long}Not so.\n")]
    got = {r["doc_id"]: r["text"] for r in rl.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "The second one has another end.", 3: "Not so.\n"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for job in (rs.without_repeated_substrings, nd.near_duplicates, rl.without_repeated_lines):
        assert job(none).count() == 0
