"""Licence texts and notices in documents, found by the digest of their canonical form.

The canonical form has lower-case words with single spaces, one spelling of each word that
licences spell in several ways, no copyright lines and no names of owners in the terms, so
that copies of a licence that differ in owner, year, case, punctuation or line breaks share
a digest. The whole text, each paragraph and each line of a document are looked up, each as
an entire text: a licence that fills a file is found as well as a notice inside one.

The complete texts of common licences, their standard headers and the paragraphs that tell
them apart lie in TEXTS, one JSON object with `license` and `text` per line; KNOWN adds short
notices.

Defined results: null and empty texts hold no licence; a part that is a paragraph and a
line at once counts once; rows that repeat a doc_id are one document, which adds up their places;
a document without an id is reported with null.
"""

import json
import pkgutil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.work import document_key, small_side

TEXTS = "license_texts.jsonl"

#: Notices that name their licence on their own.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
]

#: Equivalent spellings, as patterns over lower-case text, and the one that is kept.
SPELLINGS = [
    (r"\blicenc(e[sd]?|ing)\b", "licens$1"),
    (r"\bsub-licens", "sublicens"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\bv(?:ersion|er\.|\.)?[ \n]{0,9}(?=[0-9])", "version "),
    (
        r"\b(neither\W{1,9}the\W{1,9}names?\W{1,9}of|provided\W{1,9}by|in\W{1,9}no\W{1,9}event\W{1,9}(?:shall|will))\b"
        r"[^\n]{0,150}?(?:\n[^\n]{0,150}?)?\b(nor\W{1,9}the\W{1,9}names?|as\W{1,9}is|be\W{1,9}liable)\b",
        "$1 owner $2",
    ),
]
#: Words after "copyright" or "(c)" that go on with a sentence or a list of terms instead of naming an owner.
TERMS = (
    "holders?|owners?|notices?|licen[cs]es?|laws?|statements?|interests?|permissions?|disclaimers?|treaty|treaties|and|or|in|on|of|"
    "to|is|are|as|for|if|it|that|this|the software|the program|the library|the licen[cs]es|you|your|any|may|must|with|within|under|rights?|doctrines?|"
    "accompany|give|prominently|cause|convey|offer|use|verify|include|make|no|affirmer|protection|status|ownership|material|terms|"
    "also|lines?|patents?|resulting|representations"
)
COPYRIGHT_LINE = rf"(?m)^[^\p{{L}}\p{{N}}©\n]*(?:(?:copyright\b|\(c\))(?!\W*$|[^\p{{L}}\p{{N}}©(\n]*(?:{TERMS})\b)|©|all rights reserved).*$"


def known_texts() -> list[tuple[str, str]]:
    """(license, text) of everything that is looked up by default."""
    lines = pkgutil.get_data(__package__, TEXTS).decode().splitlines()
    return KNOWN + [(entry["license"], entry["text"]) for entry in map(json.loads, lines)]


def canonical_lines(text: Column) -> Column:
    """The text in canonical form, with its line breaks."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for pattern, kept in SPELLINGS:
        text = F.regexp_replace(text, pattern, kept)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def joined(lines: Column) -> Column:
    """Canonical lines as one line."""
    return F.trim(F.regexp_replace(lines, r"\s+", " "))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license, n_places, whole_text) of each licence of known (license, text) in each document.

    n_places counts the parts that are entirely the licence; whole_text tells whether the document is nothing else.
    """
    listed = known.select("license", joined(canonical_lines(F.col("text"))).alias("part")).where("part <> ''").distinct()
    lengths = [row[0] for row in listed.select(F.length("part")).distinct().collect()]
    listed = small_side(listed.select("license", F.sha2("part", 256).alias("digest")))

    lines = docs.select("doc_id", document_key().alias("key"), canonical_lines(F.col("text")).alias("lines"))
    paragraphs = F.filter(F.split("lines", r"\n[\n ]*\n"), lambda p: F.btrim(p, F.lit(" \n")).contains("\n"))
    single = F.transform(F.split("lines", "\n"), lambda line: F.trim(line))
    parts = F.concat(F.array(F.struct(joined(F.col("lines")).alias("part"), F.lit(True).alias("whole"))), *(
        F.transform(found, lambda part: F.struct(part.alias("part"), F.lit(False).alias("whole")))
        for found in (F.transform(paragraphs, joined), single)
    ))
    # Only a part that is as long as a known text can equal it.
    fitting = F.filter(parts, lambda p: F.length(p["part"]).isin(lengths))
    units = lines.select("doc_id", "key", F.explode(fitting).alias("p")).select("doc_id", "key", F.sha2("p.part", 256).alias("digest"), "p.whole")
    found = units.join(listed, "digest").groupBy("key", "license").agg(
        F.first("doc_id").alias("doc_id"), F.count_if(~F.col("whole")).alias("n_places"), F.max("whole").alias("whole_text")
    )
    return found.select("doc_id", "license", F.greatest("n_places", F.lit(1)).alias("n_places"), "whole_text")
