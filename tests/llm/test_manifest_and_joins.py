"""Merkle manifest, similarity join and token alignment against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sellerlens.llm import merkle, similarity_join, token_alignment
from tests.llm.corpora import documents, empty, prose, words

BLANK = r"[\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- Merkle manifest


def plain_levels(digests, arity):
    levels = [digests]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha("".join(last[i : i + arity])) for i in range(0, len(last), arity)])
    return levels


def plain_path(levels, i, arity):
    for level in levels[:-1]:
        start = i - i % arity
        yield "".join(level[start:i]), "".join(level[i + 1 : start + arity])
        i //= arity


def plain_manifest(rows, arity):
    def record(r, text):
        fields = (r.doc_id, r.source, r.lang, r.n_chars, text)
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))

    sources = defaultdict(list)
    for r in rows:
        changed = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0
        found = lower(r.text) if r.text and changed else r.text
        sources[r.source].append((r.doc_id is not None, r.doc_id or 0, record(r, r.text), record(r, found)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_levels([leaf for *_, leaf, _ in sorted(sources[s])], arity) for s in order]
    top = plain_levels([t[-1][0] for t in trees], arity)
    for k, source in enumerate(order):
        for i, (known, doc_id, leaf, found) in enumerate(sorted(sources[source])):
            path = [*plain_path(trees[k], i, arity), *plain_path(top, k, arity)]
            for left, right in path:
                found = sha(left + found + right)
            proof = sha("".join(left + right for left, right in path))
            yield doc_id if known else None, leaf, trees[k][-1][0], top[-1][0], proof, found, found == top[-1][0]


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_manifest_equals_plain_hashing(spark, arity):
    rng = random.Random(arity)
    docs = documents(spark, {i: prose(rng, rng.randint(1, 30)) for i in range(70)}).withColumn("n_chars", F.length("text"))
    docs = docs.union(docs.filter("doc_id = 3").withColumn("source", F.lit("alone")))
    got = Counter(map(tuple, merkle.tamper_drill(docs.repartition(5), arity).collect()))
    assert got == Counter(plain_manifest(docs.collect(), arity))
    assert {r[-1] for r in got} == {True, False}


def test_manifest_of_no_records_and_of_one(spark):
    docs = empty(spark).withColumn("n_chars", F.lit(0))
    assert merkle.tamper_drill(docs).count() == 0
    one = documents(spark, {7: "x" * 3_000_000}, odd=False).withColumn("n_chars", F.lit(0))
    row = merkle.tamper_drill(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == sha("")


# --- similarity join


def plain_groups(rows, n, percent):
    sets = []
    for _, text in rows:
        found = [w for w in re.split(BLANK, lower(text or "")) if w]
        sets.append({tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = defaultdict(list)
    for r, (doc_id, _) in zip(root, rows):
        least[r] += [doc_id] if doc_id is not None else []
    return Counter((d, len(s), min(least[r], default=None)) for (d, _), s, r in zip(rows, sets, root))


def near_copies(rng):
    """Three large families of edited copies, short texts among them, and unrelated texts."""
    texts = {}
    for size in (3, 12, 40, 150):
        base = words(rng, size)
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], ["new" + str(rng.random())], [copy[at].upper()]])
                copy = copy or ["gone"]
            texts[len(texts) * 3 + 1] = " ".join(copy)
    for _ in range(40):
        texts[len(texts) * 3 + 1] = "the same first words of a common line " + prose(rng, rng.randint(1, 60))
    return texts


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_groups_equal_all_pairs(spark, n, percent):
    docs = documents(spark, near_copies(random.Random(n)))
    got = Counter(map(tuple, similarity_join.similar_groups(docs.repartition(4), n, percent).collect()))
    assert got == plain_groups([(r.doc_id, r.text) for r in docs.collect()], n, percent)


def test_similar_groups_of_very_long_texts(spark):
    rng = random.Random(5)
    long = words(rng, 200_000)
    docs = documents(spark, {1: " ".join(long), 2: " ".join(long[1000:]), 3: " ".join(long[50_000:]), 4: "a " * 300_000}, odd=False)
    got = {r.doc_id: r.component_id for r in similarity_join.similar_groups(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}
    assert similarity_join.similar_groups(empty(spark)).count() == 0


def test_near_copies_meet_once_per_sequence_of_shared_runs(spark):
    """Pairs must not multiply with the length of the texts."""
    runs = {1: range(100), 2: [t for t in range(100) if t != 50], 3: range(100)}
    rows = [
        (t, before, node, 1000, (0, 0, 0, 0), place, node, node != 3)
        for node, tokens in runs.items()
        for place, (before, t) in enumerate(zip([None, *tokens], tokens))
    ]
    schema = (
        "token long, before long, node long, n long, sketch struct<s0: long, s1: long, s2: long, s3: long>, "
        "place long, root long, loose boolean"
    )
    pairs = similarity_join._meetings(spark.createDataFrame(rows, schema), 80).collect()
    assert Counter(map(tuple, pairs)) == {(1, 2): 2, (1, 3): 1, (2, 3): 2}


# --- token alignment

ODD_TEXTS = {
    1: "<|endoftext|> and <s> are plain text here, don't split",
    2: " two  spaces\t\ttabs\n\nlines ",
    3: "a▁b has the piece model's own mark",
    4: "日本語 naïve 🙂 ﬁ ①",
    5: "x" * 3000,
    6: "12345 678.90 %%% ---",
}


def plain_alignment(texts, folder):
    import sentencepiece
    from tokenizers import Tokenizer

    letters = token_alignment.byte_letters()
    pairs = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pairs.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece(i):
        text = model.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if model.is_byte(i) else text.replace("▁", " ").encode()

    def spans(tokens):
        at = 0
        for i, data in tokens:
            yield i, at, at + len(data)
            at += len(data)

    found = []
    for text in texts:
        text = text or ""
        a = [(i, bytes(letters[c] for c in pairs.id_to_token(i))) for i in pairs.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in model.encode(text)]
        if not text or any(b"".join(d for _, d in t) != (" " + text).encode() for t in (a, b)):
            a = b = []
        a, b = list(spans(a)), list(spans(b))
        links = Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, s, e in t if lo <= s < hi) for t in (a, b)] for lo, hi in zip([0, *ends], ends)]
        found.append((len(a), len(b), len(groups), links, sha(";".join("|".join(g) for g in groups)) if a else ""))
    docs = Counter(p for f in found for p in f[3])
    most = defaultdict(int)
    for (i, _), n in docs.items():
        most[i] = max(most[i], n)
    for n_a, n_b, groups, links, digest in found:
        best = sum(n for p, n in links.items() if docs[p] == most[p[0]])
        yield n_a, n_b, groups, links.total(), best, sum(n * docs[p] for p, n in links.items()), digest


def test_alignment_equals_all_pairs_of_tokens(spark, monkeypatch):
    rng = random.Random(3)
    english = "the quick brown fox jumps over lazy dogs while naïve readers aren't watching".split()
    texts = ODD_TEXTS | {i: " ".join(rng.choices(english, k=20)) + prose(rng, 20) for i in range(10, 30)}
    docs = documents(spark, texts)
    rows = docs.collect()
    expected = Counter((r.doc_id, *f) for r, f in zip(rows, plain_alignment([r.text for r in rows], os.environ["TOKENIZER_DIR"])))
    assert Counter(map(tuple, token_alignment.link_strength(docs).collect())) == expected
    # With hardly any common pairs, nearly all counts come from the shuffled join.
    monkeypatch.setattr(token_alignment, "COMMON", 2)
    assert Counter(map(tuple, token_alignment.link_strength(docs).collect())) == expected


def test_alignment_of_very_long_and_of_no_texts(spark):
    row = token_alignment.link_strength(documents(spark, {1: "some words " * 300_000}, odd=False)).first()
    assert row.n_groups >= 600_000 and row.n_links == row.n_a + row.n_b - row.n_groups
    assert token_alignment.link_strength(empty(spark)).count() == 0
