"""Sharding, source mixing, quality classifier and quality rules."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from sellerlens.llm import mixing, quality_classifier, quality_rules, sharding
from tests.llm.corpora import ODD_ROWS, documents, empty, prose, words

BLANKS = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return {i: prose(rng, rng.randint(1, 120)) for i in range(200)}


def test_shards_hold_every_row_once_in_gapless_slots(spark, texts):
    docs = documents(spark, texts)
    found = sharding.shard_documents(docs, shards=7).collect()
    assert Counter((r.doc_id, r.text, r.source, r.size) for r in found) == Counter((r.doc_id, r.text, r.source, r.size) for r in docs.collect())
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shard_documents(docs.repartition(3), shards=7).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_shards_do_not_depend_on_settings(spark, texts):
    docs = documents(spark, texts)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions in ("4", "9", "300"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted(map(str, sharding.shard_listing(sharding.shard_documents(docs)).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2]
    sizes = {r.doc_id: len((r.text or "").encode()) + 1 for r in docs.collect()}
    crcs = {r.doc_id: zlib.crc32(r.text.encode()) if r.text is not None else None for r in docs.collect()}
    for r in sharding.shard_listing(sharding.shard_documents(docs)).collect():
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (sizes[r.doc_id], crcs[r.doc_id], "rows", None)


def test_the_mix_ends_with_the_last_document_that_fits(spark):
    # One long document finishes last and doesn't fit; the ranges before it are sparse.
    times = spark.createDataFrame([(10, 0.2), (10, 0.50001), (10, 0.50002), (500, 0.9)], "size long, finish double")
    assert mixing._cut(times, 40) == 0.50002
    assert mixing._cut(times, 5) < 0.2 and mixing._cut(times, 530) == float("inf")


def test_shards_are_shuffled(spark, texts):
    rows = sharding.shard_documents(documents(spark, texts, odd=False), shards=1).orderBy("slot").collect()
    ids = [r.doc_id for r in rows]
    assert sum(a < b for a, b in zip(ids, ids[1:])) < 0.7 * len(ids)


def test_sharding_few_or_no_rows(spark):
    assert sharding.shard_documents(empty(spark)).count() == 0
    rows = sharding.shard_documents(documents(spark, {1: "a", 2: "b"}, odd=False)).collect()
    assert sorted(r.shard for r in rows) == [0, 1] and {r.slot for r in rows} == {0}


def expected_targets(sizes: dict, weights=(3, 1, 2), budget=1.5, repeats=2) -> dict:
    """Share the budget by weight; fix the sources over their limit and share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, budget * sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > repeats * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        for s in over:
            target[s] = repeats * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "c": 90, None: 40}, {"a": 5, "b": 5}, {"é": 100, "z": 1, "Z": 1000, "y": 0, "x": 70}, {None: 3}])
def test_targets_share_the_budget_by_weight(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows, (3, 1, 2), 1.5, 2).collect()}
    assert found == pytest.approx(expected_targets(sizes))


def test_mix_reaches_the_targets(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(1, 40)), "en", "big" if i % 3 else f"s{i % 5}", 0) for i in range(1500)]
    docs = spark.createDataFrame(rows + ODD_ROWS, documents(spark, {}).schema)
    found = mixing.mix_listing(docs).collect()
    assert len(found) == len(rows) + len(ODD_ROWS)
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target = Counter(), {}
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 80 for s, t in target.items())
    assert sorted(map(str, mixing.mix_listing(docs.repartition(5)).collect())) == sorted(map(str, found))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    total = sum(len(re.findall(BLANKS, r.text or "")) for r in mixed.collect())
    assert total == sum(taken.values())
    assert mixing.mix_listing(empty(spark)).count() == 0


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(3)

    def text(i: int) -> str:
        good = prose(rng, rng.randint(20, 80))
        return good if i % 4 else rng.choice([good.upper(), " ".join(w + "###" for w in good.split()), " ".join([good.split()[0]] * 40)])

    texts = {i: text(i) for i in range(600)}
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in texts] + [(None, 1), (1, None)], "doc_id bigint, quality int")
    docs = documents(spark, texts)
    rows = quality_classifier.score_listing(docs, labels).collect()
    assert len(rows) == len(texts) + len(ODD_ROWS)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in texts]
    assert len(held) > 80
    assert sum(r.predicted == (r.doc_id % 4 > 0) for r in held) / len(held) > 0.95
    kept = quality_classifier.good_documents(docs, labels, docs)
    assert kept.columns == docs.columns and 430 < kept.count() < 480


def test_classifier_without_labels(spark, texts):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in quality_classifier.score_listing(documents(spark, texts), labels).collect()} == {0.5}
    assert quality_classifier.score_listing(empty(spark), labels).count() == 0


def expected_counts(text: str) -> tuple:
    found = re.findall(BLANKS, text)
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(BLANKS, line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(spark):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices("a b c #d é\n \t|".split(" "), k=rng.randint(0, 60))) for i in range(300)}
    texts |= {301: "x " * 3000, 302: "same line\nsame line\n\n\nsame line", 303: "a b c d e a b c d e", 304: "a b c d e"}
    rows = quality_rules.judge_quality(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + len(ODD_ROWS)
    for r in rows:
        if r.doc_id in texts:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected_counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge_quality(empty(spark)).count() == 0


def test_rules_reject_junk_in_any_order(spark):
    rng = random.Random(5)
    clean = prose(rng, 60)
    junk = [clean.upper(), " ".join(w + " |" for w in clean.split()), " ".join(str(rng.random()) for _ in range(40)), clean + " lorem ipsum dolor"]
    rows = quality_rules.judge_quality(documents(spark, dict(enumerate([clean, *junk])), odd=False)).collect()
    assert {r.doc_id: r.kept for r in rows} == {0: True, 1: False, 2: False, 3: False, 4: False}
    rules = quality_rules.rejection_rules()
    counted = quality_rules.quality_counts(documents(spark, dict(enumerate([clean, *junk])), odd=False))
    for order in (list(rules), list(rules)[::-1]):
        passed = counted.select("doc_id", quality_rules.cascade(rules, order).alias("ok")).collect()
        assert [r.doc_id for r in passed if r.ok] == [0]


def test_each_rule_rejects_its_own_kind_of_junk(spark):
    """Made-up junk, one text for each rule, beside texts that only come near it."""
    rng = random.Random(12)
    clean = prose(rng, 60)
    junk = {
        "placeholders": clean + " Your text here", "markup": clean + "</div>", "templates": clean + " {{ name }}",
        "code": clean + " function() { return; }", "site_messages": "Sorry, page not found. " + prose(rng, 20),
        "wrong_encoding": clean + " cafÃ©", "control_characters": clean + "\x01\x02",
        "links": " ".join(f"{w} https://{w}.example/" for w in words(rng, 20)), "addresses": " ".join(f"{w} {w}@{w}.example" for w in words(rng, 20)),
        "menus": " » ".join(words(rng, 30)), "bullets": "\n".join("- " + prose(rng, 9).replace("\n", " ") for _ in range(12)),
        "long_runs": clean + "_" * 40, "shouting": "! ".join(words(rng, 30)), "keyword_lists": ", ".join(words(rng, 40)),
        "hex_dumps": " ".join(f"{w} {rng.randrange(16**20) | 10:020x}a1" for w in words(rng, 20)), "few_letters": " ".join("a (_)=(_)" for _ in range(30)),
    }
    near = [clean, clean + " https://a.example/ me@a.example", clean + "\n- one\n- two", clean + "! Really?", clean + " ----- 0000", "Ünï " + clean]
    rules = quality_rules.rejection_rules()
    assert len(rules) >= 20 and junk.keys() <= rules.keys()
    counted = quality_rules.quality_counts(documents(spark, dict(enumerate([*junk.values(), *near])), odd=False))
    rows = {r.doc_id: r for r in counted.select("doc_id", *[test.alias(name) for name, test in rules.items()]).collect()}
    for i, name in enumerate(junk):
        assert rows[i][name], name
    for i in range(len(junk), len(rows)):
        assert not any(tuple(rows[i])[1:]), (near[i - len(junk)], rows[i])


def test_digits_and_capitals_count_between_small_letters(spark):
    rng = random.Random(6)
    lists = [
        " ".join(f"id {rng.randint(10000, 99999)} qty {rng.randint(1000, 9999)}" for _ in range(20)),
        " ".join(f"{''.join(rng.choices('ABCDEFGH', k=6))} a{rng.choice('bcdef')}" for _ in range(20)),
    ]
    rows = quality_rules.judge_quality(documents(spark, dict(enumerate(lists)), odd=False)).collect()
    assert [(r.base_failed, r.kept) for r in rows] == [(False, False)] * 2
