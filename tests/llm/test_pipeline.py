"""The corpus pipeline on a few documents. Texts, credentials and addresses are made up for the test."""

import random
import tempfile

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _chars string, _document_row string"


def written(spark, docs, items):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark):
    draw = random.Random(6)
    syllables = ["ra", "ne", "to", "li", "mos", "ken", "da", "vi", "su", "per"]
    words = ["".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(2000)]

    def prose(n=120):
        return ". ".join(" ".join(draw.choices(words, k=12)).capitalize() for _ in range(n // 12)) + "."

    item = " ".join(draw.choices(words, k=14))
    clean = {k: prose() for k in range(1, 31)}
    texts = clean | {
        40: clean[3],
        41: clean[4] + " End",
        42: f"{prose()} {item}. {prose()}",
        43: f'{prose()}\ndb_password = "hunter2abc"\n{prose()}',
        44: "too short",
        45: "same words again and again " * 40,
        46: None,
        47: "",
    }
    docs = [(k, t, "xx", draw.choice(["a", "a", "b", None]), len(t or ""), f"c{k}", f"r{k}") for k, t in texts.items()]
    out = corpus_pipeline.run(spark, written(spark, docs + docs[:2], [(1, item)]))
    rows = {r.doc_id: r for r in out.collect()}
    assert set(rows) == set(clean) | {43} and out.count() == len(rows)
    assert all(rows[k].text == t for k, t in clean.items())
    assert "hunter2abc" not in rows[43].text and rows[43].n_chars == len(rows[43].text)
    assert all((r._chars, r._document_row) == (f"c{k}", f"r{k}") for k, r in rows.items())


def test_empty_corpus(spark):
    assert corpus_pipeline.run(spark, written(spark, [], [])).count() == 0
