"""Small texts with known results for the secret scan, the quality measures and the mixing schedule."""

import numpy as np
import pyarrow as pa

from ledgerhouse.llm import mixing, ngram_join, quality_rules, secret_scan


def test_secret_reaches_sensitive_name_through_another():
    # The credential is made up for the test.
    assert secret_scan.scan('x = "h8s7d6f5g4h3"\npassword = x\n')["spans"] == "literal:5:17"
    assert secret_scan.scan(None)["spans"] == ""


def test_secrets_in_typed_subscripted_and_spoken_assignments():
    # The credentials are made up for the test.
    for text, value in [
        ('password: str = "hunter2abc"', "hunter2abc"),
        ("let pwd: &'static str = \"hunter2abc\";", "hunter2abc"),
        ('pwd: Optional[str] | None = "hunter2abc"', "hunter2abc"),
        ('config["db_password"] = "hunter2abc"', "hunter2abc"),
        ("config['a'][ 'db_pwd' ] = 'hunter2abc'", "hunter2abc"),
        ('passphrase = "correct horse battery"', "correct horse battery"),
        ('words = "correct horse battery"\npassphrase = words', "correct horse battery"),
        ("pwd: abcd=efgh1", "abcd=efgh1"),
    ]:
        start = text.index(value)
        assert (start, start + len(value)) in secret_scan.sensitive_literals(text), text
        assert value not in secret_scan.mask(text)
    for text in ('title = "correct horse battery"', 'password_length: int = "hunter2abc"', 'pwd = "abc"', 'client_key = "plain words here"'):
        assert secret_scan.sensitive_literals(text) == [], text


def test_quality_counts_repeated_windows_and_lines():
    text = "a b c d e f g h\n" * 3
    row = quality_rules._assess(pa.array([text, None]), quality_rules.RULES).to_pylist()
    assert (row[0]["n_words"], row[0]["n_dup_lines"], row[0]["n_repeat_words"], row[0]["kept"]) == (24, 2, 24, False)
    assert row[1]["n_words"] == 0 and not row[1]["kept"]


def test_schedule_fills_every_slot_once():
    slots = mixing.schedule({"a": 70, "b": 11, "c": 0}, {"a": 0.5, "b": 0.3, "c": 0.2})
    assert sorted(np.concatenate(list(slots.values()))) == list(range(81))


def test_sources_stay_within_a_block_of_their_weights():
    # One source has a third of the weight; none is used up before the last slots.
    weights = {"big": 1 / 3} | {f"s{k}": 2 / 57 for k in range(19)}
    slots = mixing.schedule({s: round(w * 57_000) for s, w in weights.items()}, weights)
    for s, own in slots.items():
        target = own * weights[s]
        given = np.arange(len(own))
        assert (abs(given - target) < 1).all() and (abs(given + 1 - target - weights[s]) < 1 + 1e-6).all()


def test_each_of_many_sources_has_its_own_place_in_the_mix(spark):
    docs = spark.createDataFrame([(k, "x" * 10, f"site{k % 300}") for k in range(1200)], "doc_id long, text string, source string")
    weights = {f"site{k}": 1.0 + k % 3 for k in range(300)}
    for given in (None, weights):
        rows = mixing.interleave(docs, given, block_chars=10).collect()
        assert len({r.mix_source for r in rows}) == 300
        assert sorted(r.mix_slot for r in rows) == list(range(1200))
    first = [r.mix_source for r in rows if r.mix_slot < 600]
    assert all(abs(first.count(s) - 600 * w / 600) < 1 + 1e-6 for s, w in weights.items())
    assert mixing.in_mixed_order(docs.limit(0)).count() == 0


def test_stretches_carry_no_deviation_on(spark):
    sizes = {"big": 700, "mid": 300, "low": 90, "rare": 3}
    docs = [(s, "x" * (1 + k % 7)) for s, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame([(k, text, s) for k, (s, text) in enumerate(docs)], "doc_id long, text string, source string")
    weights = {"big": 0.4, "mid": 0.4, "low": 0.15, "rare": 0.05}
    rows = mixing.interleave(docs, weights, block_chars=20, stretch_blocks=25).orderBy("mix_slot", "mix_offset").collect()
    assert sorted(r.doc_id for r in rows) == list(range(1093))
    assert len({(r.mix_source, r.mix_block) for r in rows}) == len({r.mix_slot for r in rows})
    total = {s: sum(len(r.text) for r in rows if r.source == s) for s in sizes}
    given, furthest = dict.fromkeys(sizes, 0), 0
    for r in rows:
        given[r.source] += len(r.text)
        # The flow gives each source its weight's share until it is used up; find how far it is by bisection.
        low, high = 0.0, 1e6
        for _ in range(60):
            time = (low + high) / 2
            low, high = (time, high) if sum(min(w * time, total[s]) for s, w in weights.items()) < sum(given.values()) else (low, time)
        furthest = max(furthest, *(abs(given[s] - min(w * low, total[s])) for s, w in weights.items()))
    # One block, the document that reaches over its end, and the shorter last blocks of a stretch.
    assert furthest < 20 + 7 + 20
    ends = [max(r.mix_slot for r in rows if r.source == s) for s in sizes]
    assert all(r.mix_phase == sum(end < r.mix_slot for end in ends) for r in rows)


def test_different_texts_with_one_id_are_both_kept(spark):
    one, two = " ".join(f"a{k}" for k in range(60)), " ".join(f"b{k}" for k in range(60))
    docs = [(5, one), (5, two), (5, two), (5, two + " end"), (7, one + " end"), (8, two), (9, None)]
    kept = ngram_join.keep_one_per_class(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, (r.text or "")[:2]) for r in kept) == [(5, "a0"), (5, "b0"), (9, "")]
