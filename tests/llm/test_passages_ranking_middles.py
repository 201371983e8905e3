"""Repeated passages, ranked search and fill-in-middle against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wideprep.llm import fill_middle, mixing, ranking, repeated_passages

COLUMNS = "doc_id long, text string, row long, item string, starts int, n int, rank string, cut int"


def made_up_texts() -> list[str | None]:
    """Texts invented for the tests: passages and copies in common, odd ones among them."""
    rng = random.Random(3)
    words = ["the", "of", "Und", "é́x", *("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300))]

    def prose(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n"]) for _ in range(n))

    common, long = prose(90), prose(900)
    texts = [prose(rng.randint(10, 300)) for _ in range(20)]
    texts += [prose(rng.randint(0, 60)) + common + prose(rng.randint(0, 60)) for _ in range(12)]
    texts += [common[: 395 + k] + prose(20) for k in range(10)] + [long, long, long[:900] + "!" + long[900:], long[7:]]
    texts += ["ab" * 700, "z" * 3000, "z" * 399, prose(80) * 3, None, "", " ", "x", "a <M> b", "\n\n", "one\ntwo", "q" * 400]
    return texts


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, 1, "x", 2, 3, "y", 4) for i, t in enumerate(texts)], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 0])
def test_passages_that_start_twice_go(docs, texts, crowd, monkeypatch):
    monkeypatch.setattr(repeated_passages, "ORDERED", 50)
    size = repeated_passages.LENGTH
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    found = {r.doc_id: r for r in repeated_passages.without_repeats(docs, crowd).collect()}
    assert len(found) == len(texts)
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - size + 1):
            if starts[d[k : k + size]] > 1:
                gone[k : k + size] = True
        edges = np.flatnonzero(np.diff(np.r_[False, gone].astype(int)))
        row = found[i * 3]
        assert [list(x) for x in row.removed] == edges.reshape(-1, 2).tolist(), i
        assert row.kept == bytes(np.frombuffer(d, "u1")[~gone[:-1]]) and row.n_bytes == len(d)


def test_pieces_of_long_texts_share_passages(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE", 700)
    rng = random.Random(9)
    one = "".join(rng.choices("abcdefghij ", k=5000))
    rows = [(1, one), (2, "start" + one), (3, one[::-1])]
    found = {r.doc_id: r for r in repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [list(x) for x in found[1].removed] == [[0, 5000]] and found[2].kept == b"start" and not found[3].removed


def test_best_documents_equal_scoring_all(spark, docs, texts):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(pattern, text or "")]

    asked = [texts[0], texts[21][:200], "the und OF", "é́x zzz", "nowhere", "", None, texts[1]]
    items = spark.createDataFrame([(i // 2 if i < 2 else i, t, 5) for i, t in enumerate(asked)], "item_id long, text string, rank int")
    counted = {i * 3: Counter(terms(t)) for i, t in enumerate(texts)}
    documents, length = sum(map(bool, counted.values())), sum(c.total() for c in counted.values())
    holding = Counter(t for c in counted.values() for t in c)
    want = []
    for i, text in enumerate(asked):
        scores = []
        for doc_id, c in counted.items():
            m = 100 - 90 + 90 * c.total() * documents // length
            weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in {*terms(text)} & {*c}}
            scores.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items()), doc_id))
        best = [x for x in sorted(scores) if x[0] < 0][:10]
        want += [(i // 2 if i < 2 else i, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(best)]
    assert sorted(map(tuple, ranking.ranked(docs, items).collect())) == sorted(want)


def test_middles_are_cut_where_plain_code_cuts(docs, texts):
    found = {r.doc_id: r for r in fill_middle.reordered(docs).withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()}
    assert len(found) == len(texts) and {r.form for r in found.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        text, row = text or "", found[i * 3]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digits = hashlib.sha256(f"7:{i * 3}".encode()).hexdigest()
        h = [int(digits[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        form = "plain" if not text or re.search("<[PSM]>", text) else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output, row.back) == (len(lines), form, *sizes, output, text)


def test_skip_list_finds_every_rank():
    widths = np.random.default_rng(1).integers(1, 90, 5000)
    places = fill_middle.SkipList(widths)
    assert len(places.lanes) > 3
    assert [places.chars_before(k) for k in range(5001)] == np.r_[0, np.cumsum(widths)].tolist()


def test_empty_tables_give_empty_results(docs, empty):
    items = docs.select("text", docs["doc_id"].alias("item_id"))
    for found in (
        repeated_passages.without_repeats(empty),
        ranking.ranked(empty, items),
        ranking.ranked(docs, items.limit(0)),
        fill_middle.reordered(empty),
    ):
        assert found.collect() == []


def test_null_and_repeated_keys_stay(spark):
    big = 2**53 + 1
    rows = [(None, "a b c " * 100), (big, "a b c " * 100), (big, "a b c"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in repeated_passages.without_repeats(docs).collect()) == sorted(str(r[0]) for r in rows)
    assert sorted(str(r.doc_id) for r in fill_middle.reordered(docs).collect()) == sorted(str(r[0]) for r in rows)
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert {r.doc_id for r in ranking.ranked(docs, items).collect()} <= {None, big}


def test_mix_does_not_depend_on_partitions(spark):
    """Sources and texts are made up for the test."""
    rng = random.Random(4)
    rows = [(i, "word " * rng.randint(0, 400), rng.choice(["a", "a", "b", None])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    one, two = (sorted(map(tuple, mixing.taken_words(docs.repartition(n)).collect())) for n in (1, 7))
    assert one == two and sum(r[4] for r in one) > 0
