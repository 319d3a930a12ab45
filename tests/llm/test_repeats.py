"""Line, passage and near-duplicate detection, and benchmark decontamination."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import xxhash

from sellerlens.llm import decontamination, line_dedup, passage_dedup, simhash
from tests.llm.corpora import ODD_ROWS, documents, empty, prose, words


def test_repeated_lines_are_cut_from_later_documents(spark):
    rng = random.Random(1)
    shared, short = prose(rng, 12).split(".")[0] + " more words to make a line of eight.", "Short one."
    # A text's last words count only as part of a long enough sentence.
    body = [f"{prose(rng, 40)} {' '.join(words(rng, 9))}." for _ in range(4)]
    texts = {
        1: f"{body[0]}\n{shared}\n{short}", 2: f"{shared.upper()}\n{body[1]}", 3: f"{body[2]} {shared} {short}\n{body[3]}", 4: short,
        5: body[1], 6: "ééé ü " + shared,
    }
    docs = documents(spark, texts)
    found = {(r.doc_id, texts[r.doc_id][r.start : r.stop].strip()) for r in line_dedup.repeated_stretches(docs, 8).collect()}
    assert found == {(2, shared.upper()), (3, shared), (5, body[1])}
    cut = line_dedup.without_repeats(docs, 8)
    assert cut.columns == docs.columns and cut.count() == len(texts) + len(ODD_ROWS)
    after = {r.doc_id: r.text for r in cut.collect()}
    assert after[1] == texts[1] and after[4] == short and after[5] == ""
    assert after[2] == body[1]
    assert after[3] == f"{body[2]} {short}\n{body[3]}"
    assert after[9005] == ODD_ROWS[-2][1]
    assert line_dedup.repeated_stretches(empty(spark)).count() == 0


def test_listing_describes_the_cut_texts(spark):
    rng = random.Random(11)
    shared = " ".join(words(rng, 30)) + "."
    texts = {i: f"{prose(rng, 50)}\n{shared}\n{' '.join(words(rng, 25))}." for i in range(6)}
    docs = documents(spark, texts)
    cut = {r.doc_id: r.text for r in line_dedup.without_repeats(docs).collect()}
    rows = line_dedup.cut_listing(docs).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 4, 5} and {r.kept_in for r in rows} == {0}
    for r in rows:
        assert texts[r.doc_id][r.start : r.stop].strip() == shared
        assert (r.chars_left, r.left_crc32) == (len(cut[r.doc_id]), zlib.crc32(cut[r.doc_id].encode()))


def test_inline_passage_of_short_sentences_is_found(spark):
    rng = random.Random(2)
    passage = " ".join(" ".join(words(rng, 3)) + "." for _ in range(20))
    texts = {i: f"{' '.join(words(rng, 30))} {passage} {' '.join(words(rng, 30))}" for i in range(5)}
    rows = line_dedup.repeated_stretches(documents(spark, texts)).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 4} and {r.kept_in for r in rows} == {0}
    assert all(r.stop - r.start > 0.7 * len(passage) for r in rows)


def expected_passages(texts: dict[int, list[str]], n: int = 50) -> list[tuple[int, int, int, int]]:
    """Document, first word, length and first document of the runs of ``n`` words found at another place."""
    seen: dict[tuple, list] = {}
    for i, w in texts.items():
        for p in range(len(w) - n + 1):
            seen.setdefault(tuple(w[p : p + n]), []).append((i, p))
    first = {place: min(places)[0] for places in seen.values() if len(places) > 1 for place in places}
    out: list[tuple[int, int, int, int]] = []
    for (i, p), origin in sorted(first.items()):
        if first.get((i, p - 1)) == origin:
            out[-1] = (i, out[-1][1], out[-1][2] + 1, origin)
        else:
            out.append((i, p, n, origin))
    return out


def found_passages(spark, texts: dict[int, list[str]]) -> list[tuple[int, int, int, int]]:
    docs = documents(spark, {i: " ".join(w) for i, w in texts.items()})
    return sorted(map(tuple, passage_dedup.repeated_passages(docs.union(docs.limit(20))).collect()))


def test_passages_against_all_runs(spark):
    rng = random.Random(3)
    pool = [words(rng, rng.randint(45, 90)) for _ in range(12)]
    texts = {}
    for i in range(120):
        parts = [words(rng, rng.randint(0, 40))]
        for _ in range(rng.choice([0, 1, 1, 2])):
            part = rng.choice(pool)
            a = rng.randint(0, 30)
            parts += [part[a : a + rng.randint(30, 90)], words(rng, rng.randint(0, 30))]
        texts[i] = [w for part in parts for w in part]
    expected = expected_passages(texts)
    assert sum(n for _, _, n, _ in expected) > 1000
    assert found_passages(spark, texts) == expected


def test_passage_is_kept_by_the_first_document_that_holds_all_of_it(spark):
    rng = random.Random(8)
    long, other = words(rng, 120), words(rng, 40)
    texts = {
        1: words(rng, 30) + long[40:60] + words(rng, 30), 2: words(rng, 9) + long, 3: long + words(rng, 9),
        4: words(rng, 9) + other + long[:40], 5: other + words(rng, 9), 6: long[20:90],
    }
    assert found_passages(spark, texts) == [(2, 9, 120, 2), (3, 0, 120, 2), (6, 0, 70, 2)]


def test_neighbouring_short_repeats_are_no_passage(spark):
    rng = random.Random(9)
    a, b = words(rng, 30), words(rng, 30)
    assert found_passages(spark, {1: a + words(rng, 30), 2: b + words(rng, 30), 3: words(rng, 5) + a + b}) == []


def test_passages_of_one_very_common_text(spark):
    rng = random.Random(4)
    passage = words(rng, 60)
    texts = {i: words(rng, i % 7) + passage + words(rng, i % 5) for i in range(600)}
    found = found_passages(spark, texts)
    assert found == expected_passages(texts)
    assert {i for i, _, n, origin in found if n >= 60 and origin == 0} == set(texts)
    assert passage_dedup.repeated_passages(empty(spark)).count() == 0


def expected_fingerprint(text: str | None) -> int:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not tokens:
        return 0
    runs = [" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def smallest_connected(prints: list[tuple[int | None, int]], bits: int = 3) -> list[int | None]:
    """Component of each row by comparing all pairs."""
    group = list(range(len(prints)))

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= bits:
                group[top(i)] = top(j)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(prints):
        if doc_id is not None:
            least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return [least.get(top(i)) for i in range(len(prints))]


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(5)
    texts = {}
    for i in range(60):
        base = prose(rng, rng.choice([1, 2, 3, 60, 200]))
        for k in range(rng.choice([1, 1, 2, 5])):
            copy = base.split(" ")
            if k > 1:
                copy[rng.randrange(len(copy))] = "changed"
            texts[100 * i + k] = " ".join(copy)
    docs = documents(spark, texts)
    rows = sorted(simhash.near_duplicate_groups(docs).collect(), key=str)
    given = sorted(((r.doc_id, expected_fingerprint(r.text)) for r in docs.collect()), key=str)
    expected = sorted(zip([g[0] for g in given], [f"{g[1]:016x}" for g in given], smallest_connected(given)), key=str)
    assert sorted([tuple(r) for r in rows], key=str) == expected
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted({str(c) for _, _, c in expected})
    assert simhash.near_duplicate_groups(empty(spark)).count() == 0 == simhash.one_of_each_group(empty(spark)).count()


def test_index_links_all_close_fingerprints(spark):
    rng = np.random.default_rng(6)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = set(centres.tolist())
    for c in centres.tolist():
        for _ in range(12):
            for b in rng.integers(0, 64, rng.integers(1, 4)).tolist():
                c ^= 1 << b
            codes.add(c)
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    frame = spark.createDataFrame(signed, "fp long")
    roots = {r.code: r.root for r in simhash.connected(simhash.near_links(frame)).collect()}
    rows = [(c[0], c[0] & (1 << 64) - 1) for c in signed]
    assert [roots.get(c, c) for c, _ in rows] == smallest_connected(rows)


def test_benchmark_items_with_replaced_words(spark):
    rng = random.Random(7)
    items = {i: words(rng, n) for i, n in enumerate([12, 20, 40, 40, 60])}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(99, None), (None, "x y z"), (98, "")], "item_id bigint, text string")

    def inside(item: list[str], every: int | None = None) -> str:
        copy = [("other" if every and j % every == every - 1 else w) for j, w in enumerate(item)]
        return " ".join([*words(rng, 30), *copy, *words(rng, 20)])

    texts = {
        1: inside(items[0]), 2: inside(items[1]).upper(), 3: inside(items[2], 9), 4: inside(items[4], 10), 5: prose(rng, 200),
        6: inside(items[3][:18]), 7: inside(items[3][:9]), 8: inside(items[1]) + " " + inside(items[2]),
    }
    docs = documents(spark, texts)
    rows = decontamination.contaminated_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, 0), (2, 1), (3, 2), (4, 4), (6, 3), (8, 1), (8, 2)}
    exact = {(r.doc_id, r.item_id): (r.start_word, r.words, r.equal_words) for r in rows}
    assert exact[1, 0] == (30, 12, 12) and exact[6, 3] == (30, 18, 18)
    clean = decontamination.without_contamination(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(map(str, [5, 7, *(r[0] for r in ODD_ROWS)]))
    unnamed = spark.createDataFrame([(None, " ".join(items[2]))], benchmark.schema)
    found = decontamination.contaminated_passages(docs, unnamed).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found) == [(3, None, 30), (8, None, 100)]
    assert {r.doc_id for r in decontamination.without_contamination(docs, unnamed).collect()}.isdisjoint({3, 8})
    assert decontamination.contaminated_passages(empty(spark), benchmark).count() == 0
    assert decontamination.without_contamination(docs, benchmark.limit(0)).count() == docs.count()


def best_overlap(text: list[str], item: list[str]) -> tuple[int, int, int] | None:
    """Start, length and equal words of the best stretch over all ways to lay the item along the text that share a seed."""
    best = None
    for shift in range(-len(item), len(text)):
        same = {j: text[j + shift] == w for j, w in enumerate(item) if 0 <= j + shift < len(text)}
        if not any(all(same.get(j + k, False) for k, used in enumerate(m) if used == "1") and j + len(m) - 1 in same for m in decontamination.MASKS for j in same):
            continue
        stretches = [
            (sum(1 if same[j] else -decontamination.MISMATCH for j in range(a, b)), -b, -a) for a in same for b in range(a + 1, max(same) + 2)
        ]
        _, b, a = max(stretches)
        equal = sum(same[j] for j in range(-a, -b))
        if equal >= min(13, 0.8 * len(item)) and (best is None or equal > best[2]):
            best = (shift - a, a - b, equal)
    return best


def test_benchmark_overlaps_against_all_alignments(spark):
    rng = random.Random(21)
    items = {i: words(rng, rng.randint(8, 45)) for i in range(12)} | {12: ["so"] * 30, 13: ["so"] * 20 + words(rng, 10)}
    texts = {}
    for i in range(60):
        item = rng.choice(list(items.values()))
        a = rng.randint(0, len(item) // 2)
        copy = [w if rng.random() > 0.15 else "other" for w in item[a : a + rng.randint(8, 45)]]
        texts[i] = words(rng, rng.randint(0, 12)) + copy + words(rng, rng.randint(0, 12))
    texts[60], texts[61] = ["so"] * 70, ["So"] * 12
    expected = {(d, i): o for d, text in texts.items() for i, item in items.items() if (o := best_overlap([w.lower() for w in text], item))}
    assert 20 < len({d for d, _ in expected}) < len(texts)
    docs = documents(spark, {d: " ".join(text) for d, text in texts.items()}, odd=False)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id bigint, text string")
    for block in (decontamination.BLOCK_BYTES, 700):  # in one pass, and in several
        rows = decontamination.contaminated_passages(docs, benchmark, block).collect()
        assert {(r.doc_id, r.item_id): (r.start_word, r.words, r.equal_words) for r in rows} == expected and len(rows) == len(expected)
        clean = decontamination.without_contamination(docs, benchmark, block)
        assert {r.doc_id for r in clean.collect()} == texts.keys() - {d for d, _ in expected}


def test_benchmark_lookup_in_a_very_long_repetitive_text(spark):
    item = ["so"] * 60
    docs = documents(spark, {1: "so " * 400_000, 2: "and " * 400_000}, odd=False)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    rows = decontamination.contaminated_passages(docs, benchmark).collect()
    assert [(r.doc_id, r.words, r.equal_words) for r in rows] == [(1, 60, 60)]
