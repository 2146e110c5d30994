"""Near words against brute force. All words are made up for the test."""

import random

from ledgerhouse.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _variants(words):
    forms, rows = {}, {}
    for word, n in words.items():
        near = [w for w in words if _near(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
        rows[word] = n, len(near)
    result = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        result.add((word, form, root, *rows[word], words[form] if form else None))
    return result


def _words(draw):
    """Words of few letters, so that many are near and many have the same letters in another order."""
    words = {"".join(draw.choices("abcé", k=draw.choice([6, 7, 7, 8]))) for _ in range(900)}
    words |= {"".join(draw.sample("abcdefgh", 8)) for _ in range(300)} | {"a" * 3000, "a" * 3001, "zwölfte", "zwolfte"}
    return {w: draw.choice([5, 6, 7, 30, 40, 200, 1000, 7000]) for w in words}


def test_variants_match_brute_force(spark, monkeypatch):
    words = _words(random.Random(1))
    frame = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    expected = _variants(words)
    assert any(row[1] and row[1] != row[2] for row in expected)  # a chain of forms
    assert {tuple(r) for r in spelling.group_variants(frame).collect()} == expected
    # The same words dealt out to many small leaves by a tree of a small sample.
    monkeypatch.setattr(spelling, "TASK_WORDS", 60)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 500)
    assert {tuple(r) for r in spelling.group_variants(frame).collect()} == expected


def test_words_are_counted_from_whole_texts(spark):
    texts = ["Straße STRASSE-strasse", None, "", "strasse Übung übung short"] * 5
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {("straße", 5), ("strasse", 15)}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0
    few = spark.createDataFrame([("lonely", 5), ("lonely", 7), (None, 5)], "word string, n long")
    assert [tuple(r) for r in spelling.group_variants(few).collect()] == [("lonely", None, "lonely", 12, 0, None)]
