"""Language and toxicity models on small texts, held-out ones included. All texts are made up for the test."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerhouse.llm import kneser_ney, language_id, toxicity

WORDS = {
    "xa": "the river runs under old bridges while people walk home through quiet streets".split(),
    "xb": "der fluss fließt unter alten brücken während leute durch stille straßen gehen".split(),
}


def prose(draw, lang, n=30):
    return " ".join(draw.choices(WORDS[lang], k=n))


def test_language_of_unseen_and_odd_texts(spark):
    draw = random.Random(3)
    known = [(None, prose(draw, lang), lang) for lang in WORDS for _ in range(90)]
    texts = [(1, prose(draw, "xa")), (2, prose(draw, "xb")), (3, None), (4, ""), (5, "12 + 3"), (6, "zq xw kj vv qqz " * 9), (7, prose(draw, "xb", 50_000))]
    docs = spark.createDataFrame(known + [(*t, None) for t in texts], "doc_id long, text string, label string").withColumn("score", F.lit("replaced"))
    found = language_id.with_language(docs)
    rows = {r.doc_id: r for r in found.where("doc_id IS NOT NULL").collect()}
    assert found.columns == ["doc_id", *language_id.RESULT] and found.count() == 187
    assert [rows[k].lang_pred for k in (1, 2, 3, 4, 5, 7)] == ["xa", "xb", "und", "und", "und", "xb"]
    assert [rows[k].rejected for k in range(1, 8)] == [False, False, True, True, True, True, False]
    assert rows[3].score == 0 and all(0 <= r.score <= 1 for r in rows.values())
    # Models that are too large to broadcast give the same result.
    spread = {r.doc_id: r for r in language_id.with_language(docs, local_cells=0).where("doc_id IS NOT NULL").collect()}
    for k, row in rows.items():
        assert (spread[k].lang_pred, spread[k].rejected) == (row.lang_pred, row.rejected)
        assert abs(spread[k].cross_entropy - row.cross_entropy) < 1e-5 and abs(spread[k].score - row.score) < 1e-4


def test_each_of_many_languages_can_be_predicted(spark):
    draw = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = {f"l{k}": ["".join(draw.choices(draw.sample(letters, 6), k=6)) for _ in range(12)] for k in range(130)}
    rows = [(lang, " ".join(draw.choices(own, k=40)), lang if n else None) for lang, own in words.items() for n in range(4)]
    found = language_id.with_language(spark.createDataFrame(rows, "truth string, text string, label string"))
    assert found.where("truth = lang_pred").count() == len(rows)


def test_language_without_labelled_texts(spark):
    docs = spark.createDataFrame([("some words", None), (None, None)], "text string, label string")
    for cells in (language_id.LOCAL_CELLS, -1):
        assert {tuple(r)[:2] for r in language_id.with_language(docs, cells).collect()} == {("und", 0.0)}
        assert language_id.with_language(docs.limit(0), cells).count() == 0


def test_model_follows_the_formula(spark):
    texts = [("a", "abab abba"), ("a", "baba ab"), ("b", "bbb aab")]
    counts = kneser_ney.count_runs(spark.createDataFrame(texts, "label string, text string"))
    rows = counts.toArrow()
    models = kneser_ney.Models(kneser_ney.Basis(counts, False), rows["label"], rows["gram"].to_numpy(), rows["n"].to_numpy())
    seen = {(r["label"], r["gram"]): r["n"] for r in rows.to_pylist()}

    def types(label, order):
        if order == 5:
            return {g: n for (owner, g), n in seen.items() if owner == label}
        return Counter(g & ((1 << (12 * order)) - 1) for g in types(label, order + 1))

    def probability(label, gram, order):
        if order == 0:
            return 1 / 4096
        gram &= (1 << (12 * order)) - 1
        n, lower = types(label, order), probability(label, gram, order - 1)
        after = [c for g, c in n.items() if g >> 12 == gram >> 12]
        ones, twos = (list(n.values()).count(k) for k in (1, 2))
        taken = min(0.95, max(0.1, ones / (ones + 2 * twos))) if ones else 0.1
        return (max(0, n.get(gram, 0) - taken) + taken * len(after) * lower) / sum(after) if after else lower

    grams = np.unique(np.concatenate([rows["gram"].to_numpy(), kneser_ney.letter_runs(pa.array(["abc cab aaa"]))[0]]))
    expected = [[probability(label, int(g), 5) for g in grams] for label in "ab"]
    assert np.allclose(np.exp(models.evaluate(grams)), expected, rtol=1e-5)


def test_toxic_words_and_phrases_in_unseen_texts(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("aeiourstlnmdpbgc", k=draw.randrange(2, 9))) for _ in range(3000)]

    def ordinary(n):
        return " ".join(draw.choices(words, k=n))

    # The last insult is made of words that ordinary texts use too.
    threat = words[:5]
    rude = ["you stupid fool", "what a pathetic liar", " ".join(threat)]
    known = [("0", ordinary(60)) for _ in range(1500)]
    known += [("1", f"{ordinary(20)} {rude[k % 3]} {ordinary(20)}") for k in range(600)]
    texts = [(1, f"{ordinary(30)} {rude[0]} {ordinary(30)}"), (2, ordinary(60)), (3, None), (4, ""), (5, ordinary(50_000)), (6, f"{ordinary(30)} {rude[2]} {ordinary(30)}")]
    docs = spark.createDataFrame([(None, text, label) for label, text in known] + [(*t, None) for t in texts], "doc_id long, text string, label string")
    rows = {r.doc_id: r.score for r in toxicity.with_toxicity(docs).where("doc_id IS NOT NULL").collect()}
    assert rows[1] >= 0.5 and rows[6] >= 0.5 and all(rows[k] < 0.5 for k in (2, 3, 4, 5)), rows
    spread = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, local_cells=0).where("doc_id IS NOT NULL").collect()}
    assert all(abs(spread[k] - rows[k]) < 1e-3 for k in rows), (rows, spread)
