"""Searches over texts with very long runs of one character, and against brute force. All texts are made up for the test."""

import random
import re
import time
import tracemalloc

import pyarrow as pa

from ledgerhouse.llm import decontamination, license_scan, ngram_join, quality_rules, secret_scan

LONG = [" " * 1_000_000, "\n" * 1_000_000, "\n " * 500_000, "-" * 1_000_000]


def _words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def _runs(words, n=5):
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)}


def test_long_runs_take_seconds(spark):
    item, notice = "one two three four five six seven", "Licensed under the MIT License."
    secret = 'db_password = "hunter2abc"'
    docs = spark.createDataFrame([(k, f"{item}\n{notice}\n{secret}\n{run}\nend") for k, run in enumerate(LONG)], "doc_id long, text string").repartition(4)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    known = spark.createDataFrame(license_scan.KNOWN, "license string, text string")
    began = time.monotonic()
    assert {r.doc_id for r in license_scan.find_licenses(docs, known).collect()} == {0, 1, 2, 3}
    assert {r.doc_id for r in decontamination.find_items(docs, items).collect()} == {0, 1, 2, 3}
    assert [r.s.n_assign for r in docs.select(secret_scan.secrets(docs["text"]).alias("s")).collect()] == [1] * 4
    assert docs.select(secret_scan.without_secrets(docs["text"]).alias("t")).where("t LIKE '%hunter2%'").count() == 0
    assert time.monotonic() - began < 90


def test_items_match_brute_force(spark):
    draw = random.Random(8)
    vocabulary = [f"w{k}" for k in range(60)]
    items = [(k, " ".join(draw.choices(vocabulary, k=draw.randrange(3, 40)))) for k in range(30)] + [(30, None), (31, ""), (32, "--")]
    docs = []
    for k in range(120):
        words = _words(draw.choice(items)[1])
        for _ in range(draw.randrange(4)):
            if words:
                words[draw.randrange(len(words))] = "changed"
        docs.append((k, "... " + ", ".join([*draw.choices(vocabulary, k=draw.randrange(60)), *words, "end"]) + " --\n- "))
    docs += [(200, None), (201, ""), (202, "- -")]
    expected = set()
    for item, text in items:
        wanted = _runs(_words(text))
        expected |= {(doc, item) for doc, body in docs if wanted and len(wanted & _runs(_words(body))) >= 0.8 * len(wanted)}
    found = decontamination.find_items(*(spark.createDataFrame(rows, f"{key} long, text string") for key, rows in (("doc_id", docs), ("item_id", items))))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_similar_texts_match_brute_force_in_any_blocks(spark, monkeypatch):
    draw = random.Random(9)
    docs = []
    for group in range(6):
        base = [f"g{group}w{k}" for k in range(60)]
        for _ in range(12):
            words = list(base)
            for _ in range(draw.randrange(3)):
                words[draw.randrange(len(words))] = f"x{draw.random()}"
            docs.append((len(docs), " ".join(words)))
    sets = {k: _runs(text.split()) for k, text in docs}
    links = {a: {b for b, _ in docs if dict(docs)[a] != dict(docs)[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a, _ in docs}
    texts = dict(docs)
    frame = spark.createDataFrame([*docs, (500, None), (501, "")], "doc_id long, text string")
    for most in (1_000, 4):
        monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", most)
        rows = {r.doc_id: r for r in ngram_join.similarity_classes(frame).collect()}
        for a, near in links.items():
            assert rows[a].n_links == len({texts[b] for b in near})
            assert all(rows[a].class_id == rows[b].class_id for b in near)
        assert rows[500].class_id == 500 and rows[501].n_links == 0


def test_quality_rules_need_little_memory_for_many_texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(2000)]
    texts = pa.array([" ".join(draw.choices(words, k=300)) for _ in range(5000)])
    tracemalloc.start()
    try:
        quality_rules._assess(texts, quality_rules.RULES)
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()
