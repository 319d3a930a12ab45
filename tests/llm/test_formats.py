"""Web archives and licence notices."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from sellerlens.llm import license_scan, warc
from sellerlens.session import fresh_location
from tests.llm.corpora import ODD_ROWS, documents, empty, prose

PAGES = "page_id bigint, url string, html string, payload int"


def made_up_pages(spark):
    rng = random.Random(1)
    same, long = f"<p>{prose(rng, 50)}</p>", "é" * 300_000
    rows = [(i, f"https://example.com/{i}", f"<html>{prose(rng, 80)}</html>", 0) for i in range(40)]
    rows += [(50, "https://example.com/ä b\r\nX: y", same, 0), (49, None, same, 0), (51, "", same, 0), (52, "u", "", 0), (53, "u", None, 0)]
    rows += [(54, "u", long, 0), (55, "u", "a\r\n\r\nWARC/1.1\r\n\r\n", 0), (60, "u", "twice", 0), (60, "u", "twice", 0), (None, "u", same, 0), (None, "u", "alone", 0)]
    return spark.createDataFrame(rows, PAGES).repartition(3), rows


def test_archive_listing(spark):
    pages, rows = made_up_pages(spark)
    found = sorted(map(tuple, warc.archive_pages(pages).collect()), key=str)
    expected = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        first = min((r[0] for r in rows if (r[2] or "") == (html or "") and r[0] is not None), default=None)
        again = first is not None and first != page_id
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page_id, len(data), digest, "revisit" if again else "response", first if again else None))
    assert found == sorted(expected, key=str)
    small = warc.archive_pages(pages, revisit_from=10).filter("payload_bytes < 10")
    assert {r.record_type for r in small.collect()} == {"response"}
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_payloads_come_back_unchanged(spark):
    pages, rows = made_up_pages(spark)
    warc.register(spark)
    path = fresh_location(spark, "warc")
    warc.page_records(pages).write.format("warc").mode("append").save(path)
    archive = spark.read.format("warc").load(path)
    assert archive.count() == len(rows)
    html = {f"<urn:page:{r[0]}>": (r[2] or "").encode() for r in rows}
    stored = archive.filter("record_type = 'response' and record_id like '<urn:page:%'").collect()
    assert stored and all(bytes(r.payload) == html[r.record_id] for r in stored)
    revisits = archive.filter(F.col("refers_to").isNotNull()).collect()
    assert {r.record_type for r in revisits} == {"revisit"} and {bytes(r.payload) for r in revisits} == {b""}
    one = archive.filter("record_id = '<urn:page:54>' and payload_bytes > 5").select("payload_bytes", "target_uri").collect()
    assert [tuple(r) for r in one] == [(600_000, "u")]


def made_up_archive(folder, pack) -> list[bytes]:
    """Write three records as other tools do, with ``pack`` deciding how they are compressed."""
    payloads = [b"first\r\n\r\nWARC/1.0", b"", b"third" * 50_000]
    records = [
        b"WARC/1.0\r\nWARC-Type: response\r\nwarc-record-id:<urn:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, len(p), p)
        for i, p in enumerate(payloads)
    ]
    folder.mkdir()
    (folder / "crawl.warc.gz").write_bytes(pack(records))
    return payloads


PACKED = {
    "one stream": lambda records: gzip.compress(b"".join(records)),
    "a member each": lambda records: b"".join(map(gzip.compress, records)),
    "members cut anywhere": lambda records: b"".join(gzip.compress(b"".join(records)[a : a + 777]) for a in range(0, 251_000, 777)),
}


@pytest.mark.parametrize("how", PACKED)
def test_archives_of_other_tools(spark, tmp_path, how):
    warc.register(spark)
    payloads = made_up_archive(tmp_path / "a", PACKED[how])
    archive = spark.read.format("warc").load(str(tmp_path / "a"))
    assert [bytes(r.payload) for r in archive.orderBy("record_id").collect()] == payloads
    assert [r.payload_bytes for r in archive.select("record_id", "payload_bytes").orderBy("record_id").collect()] == [*map(len, payloads)]
    assert archive.filter("record_id = '<urn:2>'").count() == 1


@pytest.mark.parametrize("broken", [
    lambda records: gzip.compress(b"".join(records))[:-40],
    lambda records: gzip.compress(b"".join(records)[:-400]),
    lambda records: gzip.compress(b"no record at all"),
    lambda records: gzip.compress(b"x" * 3_000_000),
    lambda records: gzip.compress(records[0].replace(b"Content-Length: 17", b"Content-Length: 9999999")),
])
def test_broken_archives_raise_an_error(spark, tmp_path, broken):
    warc.register(spark)
    made_up_archive(tmp_path / "a", broken)
    with pytest.raises(Exception, match="archive|record"):
        spark.read.format("warc").load(str(tmp_path / "a")).collect()


def test_base_phrases_against_a_word_scan(spark):
    rng = random.Random(2)
    pieces = ["Apache License", "apache  license,", "CC-BY", "cc by sa", "MIT\nLicense", "gnu General public LICENSE v3", "license", "apache", "some", "é", "GNU", "x1"]
    texts = {i: rng.choice([" ", "(", ""]) + " ".join(rng.choices(pieces, k=rng.randint(0, 30))) for i in range(200)}
    rows = license_scan.scan_licenses(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + len(ODD_ROWS)
    for r in rows:
        if r.doc_id not in texts:
            continue
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), texts[r.doc_id]))
        hits = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in hits]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(found), len(hits), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert license_scan.scan_licenses(empty(spark)).count() == 0


def test_longer_detections_suppress_those_inside(spark):
    texts = {
        1: "Licensed under the Apache License, Version 2.0.",
        2: "SPDX-License-Identifier: MPL-2.0",
        3: "This library is free software under the GNU Lesser General Public License version 2.1, see the MIT License too.",
        4: "Released under Creative Commons CC-BY-NC-SA 4.0.",
        5: "Nothing to see here, all rights and wrongs considered.",
        6: "Distributed under the terms of the BSD 3-Clause license. All rights reserved.",
    }
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert {i: rows[i].labels for i in texts} == {
        1: "apache,apache-2.0", 2: "mpl-2.0", 3: "lgpl,mit", 4: "cc-by,cc-by-nc-sa", 5: "", 6: "bsd-3-clause,proprietary",
    }
    assert rows[2].score == 1.0 and rows[5].score == 0.0 and rows[1].score == 0.95


def test_usual_notices_are_found_and_projects_are_not(spark):
    texts = {
        1: ("License: MIT", "mit"),
        2: ("You may copy it under the terms of the GNU GPL.", "gpl"),
        3: ("Our service is available under Apache Spark clusters.", ""),
        4: ("SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR (Apache-2.0 WITH LLVM-exception) OR MIT", "apache-2.0,gpl-2.0,mit"),
        5: ("license = BSD", "bsd"),
        6: ("Everyone needs a driving license. MIT is a university.", ""),
        7: ("Released under Apache, see the notice.", "apache"),
        8: ("SPDX-License-Identifier: " + " OR ".join(["ISC"] * 25) + " OR Zlib", "isc,zlib"),
        9: ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
        10: ("Business Source License 1.1; later the Elastic License 2.0", "busl-1.1,elastic-2.0"),
    }
    rows = license_scan.scan_licenses(documents(spark, {i: t for i, (t, _) in texts.items()}, odd=False)).collect()
    assert {r.doc_id: r.labels for r in rows} == {i: labels for i, (_, labels) in texts.items()}
    written = [*license_scan.NAMES, *license_scan.SPDX_IDS, *license_scan.SHORT_NAMES, *license_scan.SENTENCES]
    assert len(written) >= 200


def test_a_very_long_text_is_scanned_whole(spark):
    text = "word " * 400_000 + "MIT License"
    row = license_scan.scan_licenses(documents(spark, {1: text}, odd=False)).first()
    assert (row.n_words, row.first_word, row.labels) == (400_002, 400_000, "mit")


def matched_texts(pattern: str) -> list[str]:
    """Texts that ``pattern`` matches, with every alternative and with each optional part left out and put in."""

    def texts(items) -> list[str]:
        out = [""]
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                parts = [chr(value)]
            elif name == "IN":
                parts = [chr(value[0][1] if str(value[0][0]) == "LITERAL" else value[0][1][0])]
            elif name == "BRANCH":
                parts = [t for branch in value[1] for t in texts(branch)]
            elif name == "SUBPATTERN":
                parts = texts(value[-1])
            elif name == "MAX_REPEAT":
                least, _, inner = value
                parts = [t * n for n in {least, max(least, 1)} for t in texts(inner)]
            else:
                parts = [""]  # a look at the neighbouring words
            out = [a + b for a in out for b in dict.fromkeys(parts)]
        return out

    return texts(re._parser.parse(pattern))


def test_licence_keywords_stand_in_every_matched_text():
    patterns = {(r["keyword"], r["pattern"]) for r in license_scan.signature_rules()}
    for keyword, pattern in patterns:
        for text in matched_texts(pattern):
            assert keyword in text and any(mark in text for mark in license_scan.MARKS), (keyword, text)


def test_licence_names_without_their_short_form(spark):
    texts = {
        "cc-by-nc": "Creative Commons Attribution-Non-Commercial", "cddl": "Common Development and Distribution License",
        "psf": "PSF license", "mit": "Expat license",
    }
    rows = license_scan.scan_licenses(documents(spark, dict(enumerate(texts.values())), odd=False)).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(texts))


def test_identifiers_short_names_and_licence_texts(spark):
    texts = [
        ("SPDX-License-Identifier: MIT", "mit"),
        ("SPDX-License-Identifier: (MIT OR Apache-2.0)", "apache-2.0,mit"),
        ("It is released under the GPL.", "gpl"),
        ("Published under the MIT Press imprint.", ""),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that", "isc"),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "bsd"),
    ]
    rows = license_scan.scan_licenses(documents(spark, {i: t for i, (t, _) in enumerate(texts)}, odd=False)).collect()
    assert {r.doc_id: r.labels for r in rows} == {i: labels for i, (_, labels) in enumerate(texts)}
