"""Removal of repeated passages against brute force, and licences in small documents. All texts are made up for the test."""

import random
import re
import textwrap

from ledgerhouse.llm import license_scan, passage_dedup


def removed_bytes(docs, length):
    """(doc_id, text) -> kept bytes, by looking at every stretch."""
    first = {}
    for key, text in docs:
        body = (text or "").encode()
        for at in range(len(body) - length + 1):
            stretch = body[at : at + length]
            first[stretch] = min(first.get(stretch, (key, at)), (key, at))
    kept = []
    for key, text in docs:
        body = (text or "").encode()
        gone = set()
        for at in range(len(body) - length + 1):
            if first[body[at : at + length]] < (key, at):
                gone.update(range(at, at + length))
        kept.append((key, text, bytes(b for k, b in enumerate(body) if k not in gone)))
    return kept


def test_repeats_match_brute_force(spark):
    draw = random.Random(5)

    def prose(n):
        return "".join(draw.choice("abcdé \n") for _ in range(n))

    passages = [prose(n) for n in (60, 99, 100, 101, 180, 400)]
    docs = [(k, prose(draw.randrange(90)).join(draw.choices(passages, k=draw.randrange(1, 6)))) for k in range(60)]
    docs += [(70, docs[3][1]), (71, docs[3][1][:150] + "x" + docs[3][1][150:]), (72, "a" * 500), (73, "ab" * 300), (74, "a" * 130)]
    docs += [(75, None), (76, ""), (77, "short"), (5, docs[5][1]), (6, docs[7][1]), (78, prose(50) + "a" * 120)]
    rows = passage_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    def order(row):
        return row[0], row[1] or "", row[2]

    assert sorted(((r.doc_id, r.text, bytes(r.kept)) for r in rows), key=order) == sorted(removed_bytes(docs, passage_dedup.LENGTH), key=order)
    for r in rows:
        assert len((r.text or "").encode()) - len(r.kept) == sum(s.end - s.start for s in r.removed)


def test_repeats_in_no_documents(spark):
    assert passage_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_licenses_are_found_as_text_paragraph_and_line(spark):
    known = [("A", "Do what you like.\n\nKeep this licence."), ("B", "Licensed under version 3 of B.")]
    docs = [
        (1, "Copyright 2020 Somebody\ndo what YOU like\n\nKeep this license!"),
        (2, "Some text.\n# Licenced under v3 of B\nMore text.\n\nLicensed under\nversion 3 of B."),
        (3, "Licensed under version 3 of B, or not."),
        (4, None),
        (5, ""),
        (None, "Licensed under version 3 of B."),
    ]
    found = license_scan.find_licenses(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(known, "license string, text string")
    )
    assert {tuple(r) for r in found.collect()} == {(1, "A", 1, True), (2, "B", 2, False), (None, "B", 1, True)}
    assert license_scan.find_licenses(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(known, "license string, text string")).count() == 0


def test_common_licenses_are_found_as_files_and_headers(spark):
    known = license_scan.known_texts()
    complete = [(name, text) for name, text in known if len(text) > 500]
    assert {"Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= {name for name, _ in complete}
    docs = [(k, f"Copyright (c) 2020 Somebody\n\n{text}") for k, (_, text) in enumerate(complete)]
    # The same texts with other line breaks.
    docs += [(1000 + k, "\n\n".join(textwrap.fill(" ".join(p.split()), 72) for p in re.split(r"\n\s*\n", text))) for k, (_, text) in enumerate(complete)]
    header = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at'
    docs.append((-1, "# " + header.replace("\n", "\n# ") + "\n#\n#     http://www.apache.org/licenses/LICENSE-2.0\n\nimport os\n"))
    found = license_scan.find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(known, "license string, text string")).collect()
    assert {(r.doc_id, r.license) for r in found if r.whole_text} == {(k + more, name) for k, (name, _) in enumerate(complete) for more in (0, 1000)}
    assert [(r.license, r.whole_text) for r in found if r.doc_id == -1] == [("Apache-2.0", False)]
