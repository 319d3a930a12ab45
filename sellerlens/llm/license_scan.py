"""Detecting licence notices with ordered signature rules.

A rule is a licence name combined with a phrase in which names are used, such
as "licensed under the NAME", an SPDX identifier, a short name after words of
licensing, or a sentence of a licence's own text. All are patterns over
normalised text: lower case, words separated by single blanks. A text is tested
for a rule's keyword first, and only then for the rule. Overlapping detections are
resolved: one that lies within another is dropped, and of equal ones the
earlier rule wins.

Everything is written with Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
"""Phrases that are always reported, at every place, and the label of each."""

NAMES = [
    # label, keyword that stands in every text the name matches, name in normalised text
    ("gpl-3.0", "gnu", "gnu general public licen[cs]e (version 3|v3)( 0)?( or( any)? later( version)?)?"),
    ("gpl-2.0", "gnu", "gnu general public licen[cs]e (version 2|v2)( 0)?( or( any)? later( version)?)?"),
    ("gpl-1.0", "gnu", "gnu general public licen[cs]e (version 1|v1)( 0)?"),
    ("lgpl", "lesser", "gnu lesser general public licen[cs]e( (version|v) ?[23]( [01])?)?"),
    ("lgpl-2.0", "library general", "gnu library general public licen[cs]e( (version|v) ?2( 0)?)?"),
    ("agpl-3.0", "affero", "gnu affero general public licen[cs]e( (version|v) ?3( 0)?)?"),
    ("gfdl", "documentation", "gnu free documentation licen[cs]e( version 1 [123])?"),
    ("gpl", "gnu", "gnu general public licen[cs]e"),
    ("gpl-3.0", "gpl", "(gpl 3 0( only| or later)?|gplv3)"),
    ("gpl-2.0", "gpl", "(gpl 2 0( only| or later)?|gplv2)"),
    ("lgpl", "lgpl", "lgpl( ?v?[23]( [01])?)?( only| or later)?"),
    ("agpl-3.0", "agpl", "agpl( ?v?3( 0)?)?( only| or later)?"),
    ("apache-2.0", "apache", "apache licen[cs]e (version )?2( 0)?"),
    ("apache-1.1", "apache", "apache (software )?licen[cs]e (version )?1 1"),
    ("apache-2.0", "apache", "apache 2 0"),
    ("apache", "apache", "apache licen[cs]e"),
    ("mit", "mit", "mit licen[cs]e"),
    ("mit", "expat", "expat licen[cs]e"),
    ("mit", "x11", "(mit )?x11 licen[cs]e"),
    ("isc", "isc", "isc licen[cs]e"),
    ("bsd-2-clause", "bsd", "(2 clause bsd|bsd 2 clause|simplified bsd|freebsd)( licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(3 clause bsd|bsd 3 clause|new bsd|modified bsd|revised bsd)( licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "(4 clause bsd|bsd 4 clause|original bsd)( licen[cs]e)?"),
    ("bsd", "bsd", "bsd (style )?licen[cs]e"),
    ("0bsd", "0bsd", "0bsd"),
    ("mpl-2.0", "mozilla", "mozilla public licen[cs]e (version |v )?2( 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e (version |v )?1 [01]"),
    ("mpl-2.0", "mpl", "mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse public licen[cs]e( (version |v )?[12]( 0)?)?"),
    ("cddl", "common development", "common development and distribution licen[cs]e( cddl)?( (version )?1 [01])?"),
    ("cddl", "cddl", "cddl( (version )?1 [01])?"),
    ("eupl", "european union", "european union public licen[cs]e( (version |v )?1 [012])?"),
    ("artistic-2.0", "artistic", "artistic licen[cs]e( (version )?[12]( 0)?)?"),
    ("boost", "boost", "boost software licen[cs]e( (version )?1 0)?"),
    ("zlib", "zlib", "zlib( libpng)? licen[cs]e"),
    ("unlicense", "unlicense", "(the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl( (version )?2)?"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("psf", "python", "python software foundation licen[cs]e( (version )?2)?"),
    ("psf", "psf", "psf licen[cs]e( (version )?2)?"),
    ("ofl-1.1", "font", "(sil )?open font licen[cs]e( (version )?1 [01])?"),
    ("odbl", "database", "(odc )?open database licen[cs]e( (version |v )?1 0)?"),
    ("cc0-1.0", "cc0", "(creative commons )?cc0( 1 0( universal)?)?"),
    ("cc-by-nc-nd", "nc", "(creative commons )?cc by nc nd( [1234] [05])?( [a-z]{2,13})?"),
    ("cc-by-nc-sa", "nc", "(creative commons )?cc by nc sa( [1234] [05])?"),
    ("cc-by-nc", "nc", "(creative commons )?cc by nc( [1234] [05])?"),
    ("cc-by-sa", "sa", "(creative commons )?cc by sa( [1234] [05])?"),
    ("cc-by-nd", "nd", "(creative commons )?cc by nd( [1234] [05])?"),
    ("cc-by", "cc by", "(creative commons )?cc by( [1234] [05])?"),
    ("cc-by-nc", "commercial", "creative commons attribution non ?commercial( [1234] [05])?( international)?"),
    ("cc-by-sa", "alike", "creative commons attribution share ?alike( [1234] [05])?( international)?"),
    ("cc-by", "attribution", "creative commons attribution( [1234] [05])?( international)?"),
    ("ms-pl", "microsoft public", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal licen[cs]e"),
    ("ncsa", "ncsa", "((university of )?illinois )?ncsa( open source)? licen[cs]e"),
    ("php", "php", "php licen[cs]e( (version |v )?3( 0[01]?)?)?"),
    ("ruby", "ruby", "ruby licen[cs]e"),
    ("perl", "same terms as perl", "same terms as perl( itself)?"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("w3c", "w3c", "w3c (software|document)( and document| notice and)? licen[cs]e"),
    ("cecill", "cecill", "cecill( [bc])?( (version |v )?[12]( [01])?)?( licen[cs]e)?"),
    ("afl-3.0", "academic free", "academic free licen[cs]e( (version |v )?[123]( [01])?)?"),
    ("osl-3.0", "open software", "open software licen[cs]e( (version |v )?[123]( [01])?)?"),
    ("ecl-2.0", "educational community", "educational community licen[cs]e( (version |v )?[12]( 0)?)?"),
    ("cpal", "common public attribution", "common public attribution licen[cs]e( (version |v )?1( 0)?)?"),
    ("cpl", "common public", "common public licen[cs]e( (version |v )?1( 0)?)?"),
    ("ipl", "ibm public", "ibm public licen[cs]e( (version |v )?1( 0)?)?"),
    ("apsl", "apple public", "apple public source licen[cs]e( (version |v )?[12]( [012])?)?"),
    ("qpl", "q public", "q public licen[cs]e( (version |v )?1( 0)?)?"),
    ("sleepycat", "sleepycat", "sleepycat licen[cs]e"),
    ("busl-1.1", "business source", "business source licen[cs]e( (version |v )?1( 1)?)?"),
    ("sspl", "server side public", "server side public licen[cs]e( (version |v )?1)?"),
    ("elastic-2.0", "elastic", "elastic licen[cs]e( (version |v )?2( 0)?)?"),
    ("polyform", "polyform", "polyform (noncommercial|small business|shield|strict|free trial)( licen[cs]e)?( 1 0 0)?"),
    ("libpng", "libpng", "libpng licen[cs]e( (version |v )?2( 0)?)?"),
    ("ijg", "independent jpeg", "independent jpeg group licen[cs]e"),
    ("ftl", "freetype", "freetype (project )?licen[cs]e"),
    ("unicode", "unicode", "unicode( data files and software)? licen[cs]e"),
    ("vim", "vim", "vim licen[cs]e"),
    ("curl", "curl", "curl licen[cs]e"),
    ("beerware", "beer", "beer ?ware licen[cs]e"),
    ("json", "json", "json licen[cs]e"),
    ("upl", "universal permissive", "universal permissive licen[cs]e( (version |v )?1( 0)?)?"),
    ("lppl", "latex project", "latex project public licen[cs]e( (version |v )?1( [0-3][abc]?)?)?"),
    ("mulan-2.0", "mulan", "mulan (permissive software licen[cs]e|psl)( (version |v )?[12]( 0)?)?"),
    ("odc-by", "odc", "(odc attribution|odc by)( licen[cs]e)?( 1 0)?"),
    ("pddl", "public domain dedication", "(odc )?public domain dedication and licen[cs]e( 1 0)?"),
    ("ogl-uk", "open government", "open government licen[cs]e( (version |v )?[123]( 0)?)?"),
    ("cdla-permissive", "community data", "community data licen[cs]e agreement permissive( (version )?[12]( 0)?)?"),
    ("cdla-sharing", "community data", "community data licen[cs]e agreement sharing( (version )?1( 0)?)?"),
    ("openrail", "rail", "(creativeml |bigscience |bigcode )?open ?rail( m)?( licen[cs]e)?"),
    ("llama", "llama", "llama ([234]( [123])? )?community licen[cs]e( agreement)?"),
    ("public-domain", "public domain", "(released|dedicated|placed) (in|in to|into|to) the public domain"),
    ("proprietary", "all rights", "all rights reserved"),
]

USES = [
    # confidence, phrase around a name
    (1.0, "spdx licen[cs]e identifier {}"),
    (0.95, "(licen[cs]ed|released|distributed|published|available|provided) under( the)?( terms of( the)?)? {}"),
    (0.9, "(subject to|see|terms of|conditions of|governed by)( the)? {}"),
    (0.8, "(this|copy of|text of) ?(the|is)? {}"),
    (0.6, "{}"),
]

SPDX_IDS = [
    # label, identifier in normalised text
    ("gpl-1.0", "gpl 1 0( only| or later)?"),
    ("gpl-2.0", "gpl 2 0( only| or later)?"),
    ("gpl-3.0", "gpl 3 0( only| or later)?"),
    ("lgpl-2.0", "lgpl 2 0( only| or later)?"),
    ("lgpl", "lgpl (2 1|3 0)( only| or later)?"),
    ("agpl-3.0", "agpl 3 0( only| or later)?"),
    ("gfdl", "gfdl 1 [123]( only| or later)?"),
    ("apache-2.0", "apache 2 0"),
    ("apache-1.1", "apache 1 1"),
    ("mit", "(mit|x11)"),
    ("mit-0", "mit 0"),
    ("isc", "isc"),
    ("0bsd", "0bsd"),
    ("bsd-2-clause", "bsd 2 clause"),
    ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-4-clause", "bsd 4 clause"),
    ("mpl-1.1", "mpl 1 [01]"),
    ("mpl-2.0", "mpl 2 0"),
    ("epl-1.0", "epl 1 0"),
    ("epl-2.0", "epl 2 0"),
    ("cddl", "cddl 1 [01]"),
    ("eupl", "eupl 1 [012]"),
    ("artistic-2.0", "artistic 2 0"),
    ("boost", "bsl 1 0"),
    ("zlib", "zlib"),
    ("unlicense", "unlicense"),
    ("wtfpl", "wtfpl"),
    ("openssl", "openssl"),
    ("psf", "(psf|python) 2 0"),
    ("ofl-1.1", "ofl 1 1"),
    ("odbl", "odbl 1 0"),
    ("cc0-1.0", "cc0 1 0"),
    ("cc-by-nc-nd", "cc by nc nd [1234] [05]"),
    ("cc-by-nc-sa", "cc by nc sa [1234] [05]"),
    ("cc-by-nc", "cc by nc [1234] [05]"),
    ("cc-by-sa", "cc by sa [1234] [05]"),
    ("cc-by-nd", "cc by nd [1234] [05]"),
    ("cc-by", "cc by [1234] [05]"),
    ("ms-pl", "ms pl"),
    ("ms-rl", "ms rl"),
    ("ncsa", "ncsa"),
    ("php", "php 3 0[01]?"),
    ("ruby", "ruby"),
    ("perl", "artistic 1 0 perl"),
    ("postgresql", "postgresql"),
    ("w3c", "w3c( [0-9]{8})?"),
    ("cecill", "cecill( [bc])?( [12] [01])?"),
    ("afl-3.0", "afl 3 0"),
    ("osl-3.0", "osl 3 0"),
    ("ecl-2.0", "ecl 2 0"),
    ("cpal", "cpal 1 0"),
    ("cpl", "cpl 1 0"),
    ("ipl", "ipl 1 0"),
    ("apsl", "apsl [12] [012]"),
    ("qpl", "qpl 1 0"),
    ("sleepycat", "sleepycat"),
    ("busl-1.1", "busl 1 1"),
    ("sspl", "sspl 1 0"),
    ("elastic-2.0", "elastic 2 0"),
    ("polyform", "polyform (noncommercial|small business) 1 0 0"),
    ("libpng", "libpng( 2 0)?"),
    ("ijg", "ijg"),
    ("ftl", "ftl"),
    ("unicode", "unicode (3 0|dfs 201[56]|tou)"),
    ("vim", "vim"),
    ("curl", "curl"),
    ("beerware", "beerware"),
    ("json", "json"),
    ("upl", "upl 1 0"),
    ("lppl", "lppl 1 [0-3][abc]?"),
    ("mulan-2.0", "mulanpsl 2 0"),
    ("odc-by", "odc by 1 0"),
    ("pddl", "pddl 1 0"),
    ("ogl-uk", "ogl uk [123] 0"),
    ("cdla-permissive", "cdla permissive [12] 0"),
    ("cdla-sharing", "cdla sharing 1 0"),
]
SPDX_TAG = r"(?i)spdx[- ]licen[cs]e[- ]identifier:?([^\r\n]*)"
SPDX_FIRST, SPDX_OTHER = "spdx licen[cs]e identifier {}", " (?:or|and) {}(?! [0-9])(?= )"
"""An identifier stands alone or follows others on its line, as in "MIT OR Apache-2.0"."""

PROJECTS = "airflow|ant|arrow|avro|beam|cassandra|commons|flink|hadoop|hbase|hive|http|httpd|iceberg|kafka|lucene|maven|nifi|orc|parquet|pulsar|server|software foundation|solr|spark|tomcat|web server|zookeeper"
"""What "apache" names other than a licence."""

SHORT_NAMES = [
    # label, keyword, short name, which tells a licence only after words of licensing
    ("gpl-3.0", "gpl", "(gnu )?gpl ?(v|version )?3( 0)?"),
    ("gpl-2.0", "gpl", "(gnu )?gpl ?(v|version )?2( 0)?"),
    ("gpl", "gpl", "(gnu )?gpl"),
    ("lgpl", "lgpl", "gnu lgpl"),
    ("agpl-3.0", "agpl", "gnu agpl"),
    ("mit", "mit", "mit(?! press)"),
    ("mit", "expat", "expat"),
    ("isc", "isc", "isc"),
    ("bsd", "bsd", "bsd"),
    ("apache", "apache", f"apache(?! ({PROJECTS}) )"),
    ("mpl", "mpl", "mpl"),
    ("epl", "epl", "epl"),
    ("eupl", "eupl", "eupl"),
    ("zlib", "zlib", "zlib"),
]
LICENSINGS = [
    "(licen[cs]ed|released|distributed|published|available|provided) under( the)?( terms of( the)?)? {}",
    "(under|accept|to)( the)? (terms|conditions)( and conditions)? of( the)? {}",
    "(?<! (a|any|driving|driver s|no) )licen[cs]e( is| type| name| id)? {}(?! licen[cs]e)",
    "(covered|governed) by( the)? {}",
]
"""Sentences and metadata lines, such as "License: MIT", in which short names stand."""

SENTENCES = [
    # label, keyword, sentence of the licence's text
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("boost", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "permission to use", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "permission to use", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-3-clause", "endorse or promote", "names of (its|the) contributors may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "all advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("zlib", "held liable for any damages", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("apache-2.0", "you may not use this file", "you may not use this file except in compliance with the licen[cs]e"),
    ("apache-2.0", "perpetual worldwide", "perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[cs]e to reproduce"),
    ("gpl", "redistribute it and or modify", "you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("gpl-3.0", "free copyleft", "the gnu general public licen[cs]e is a free copyleft licen[cs]e for software and other kinds of works"),
    ("lgpl", "redistribute it and or modify", "you can redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e"),
    ("agpl-3.0", "network server software", "specifically designed to ensure cooperation with the community in the case of network server software"),
    ("mpl-2.0", "source code form is subject", "this source code form is subject to the terms of the mozilla public licen[cs]e"),
    ("epl-2.0", "accompanying materials", "this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e"),
    ("wtfpl", "what the", "do what the [a-z]{4} you want to public licen[cs]e"),
    ("postgresql", "without a written agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("ncsa", "deal with the software", "to deal with the software without restriction including without limitation the rights"),
    ("json", "used for good", "the software shall be used for good not evil"),
    ("beerware", "buy me a beer", "you can buy me a beer in return"),
    ("vim", "there are no restrictions", "there are no restrictions on distributing unmodified copies of vim"),
    ("ofl-1.1", "reserved font name", "no modified version of the font software may use the reserved font name"),
    ("cc-by-sa", "share adapted material", "if you share adapted material you produce .{0,20}the adapter s licen[cs]e you apply must be a creative commons"),
    ("proprietary", "confidential and proprietary", "confidential and proprietary( information)?"),
    ("proprietary", "unauthorized", "unauthorized (copying|reproduction|distribution) of this (file|software|document)"),
    ("cc0-1.0", "waived all copyright", "waived all copyright and related or neighbou?ring rights"),
]

MARKS = [
    "licens", "licenc", "gpl", "cc0", "cc by", "creative commons", "spdx", "bsd", "public domain", "all rights",
    "wtfpl", "cddl", "mpl", "same terms as perl", "cecill", "rail", "polyform", "mulan psl", "odc by", "odc attribution",
    "terms of", "conditions of", "covered by", "governed by", "apache", "released under", "distributed under", "published under", "available under", "provided under",
    *dict.fromkeys(keyword for _, keyword, _ in SENTENCES),
]
"""One of these stands in every text that any rule or phrase can match."""


def signature_rules() -> list[dict]:
    """All rules in order, the most telling use of a name first."""
    found = [(label, keyword, sure, use.format(f"(?:{name})")) for sure, use in USES for label, keyword, name in NAMES]
    found += [(label, "spdx", 1.0, SPDX_FIRST.format(f"(?:{name})")) for label, name in SPDX_IDS]
    found += [(label, keyword, 0.9, use.format(f"(?:{name})")) for use in LICENSINGS for label, keyword, name in SHORT_NAMES]
    found += [(label, keyword, 0.95, sentence) for label, keyword, sentence in SENTENCES]
    return [
        {"rule": i, "label": label, "keyword": keyword, "confidence": sure, "pattern": pattern}
        for i, (label, keyword, sure, pattern) in enumerate(found)
    ]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def places(norm: Column, pattern: Column) -> Column:
    """First and last word of each match in ``norm``, which begins and ends with a blank."""
    marked = F.split(F.trim(F.regexp_replace(norm, F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )")), F.lit("<$0>"))), F.lit(" "))

    def where(test) -> Column:
        return _let(marked, lambda words: F.filter(F.transform(words, lambda w, i: F.when(test(w), i)), lambda i: i.isNotNull()))

    return F.arrays_zip(where(lambda w: w.startswith("<")).alias("start"), where(lambda w: w.endswith(">")).alias("stop"))


def _detections(norm: Column) -> Column:
    """All matches of the rules whose keyword occurs."""
    rules = F.array(*[
        F.struct(*[F.lit(v).alias(k) for k, v in rule.items()]) for rule in signature_rules()
    ])
    tried = F.filter(rules, lambda r: F.contains(norm, r["keyword"]) & F.rlike(norm, F.concat(F.lit(" (?:"), r["pattern"], F.lit(") "))))
    return F.flatten(F.transform(tried, lambda r: F.transform(
        places(norm, r["pattern"]),
        lambda p: F.struct(p["start"].alias("start"), p["stop"].alias("stop"), r["rule"].alias("rule"), r["label"].alias("label"), r["confidence"].alias("confidence")),
    )))


def _other_identifiers(text: Column) -> Column:
    """Labels of the identifiers that follow the first one in SPDX expressions, however long these are."""
    lines = F.array_join(F.regexp_extract_all(text, F.lit(SPDX_TAG), F.lit(1)), " ; ")
    norm = F.concat(F.lit(" "), F.lower(F.regexp_replace(lines, SEPARATORS, " ")), F.lit(" "))
    return _let(norm, lambda line: F.filter(
        F.array(*[F.when(F.rlike(line, F.lit(SPDX_OTHER.format(f"(?:{name})"))), F.lit(label)) for label, name in SPDX_IDS]),
        lambda label: label.isNotNull(),
    ))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence labels of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the four fixed
    phrases), ``first_word`` and ``last_word`` (their first and last place,
    counted in words from 0, else null), ``base_labels``, ``labels`` (those
    and the labels of all detections that remain; distinct, sorted and joined
    by commas) and ``score``, the confidence of the surest detection, 0
    without any. Null and empty texts have no words and no labels. Each row is
    judged by itself, repeated ones too. A very long text takes about a hundred
    times its size in one task's memory.
    """
    words = F.trim(F.lower(F.regexp_replace(F.coalesce("text", F.lit("")), SEPARATORS, " ")))
    blanks = F.octet_length("words") - F.octet_length(F.replace(F.col("words"), F.lit(" "), F.lit("")))
    marked = reduce(or_, [F.contains("words", F.lit(mark)) for mark in MARKS])
    base = F.lit("|".join(PHRASES))
    read = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row_no"), words.alias("words")).select(
        "doc_id", "row_no",
        F.when(F.col("words") == "", 0).otherwise(blanks + 1).cast("long").alias("n_words"),
        F.when(marked, F.concat(F.lit(" "), "words", F.lit(" "))).alias("norm"),
        F.when(F.contains("words", F.lit("spdx")), _other_identifiers(F.col("text"))).otherwise(F.array().cast("array<string>")).alias("others"),
    )
    found = read.select(
        "doc_id", "row_no", "n_words", "others",
        F.when(F.col("norm").isNotNull(), places(F.col("norm"), base)).alias("places"),
        F.filter(F.array(*[F.when(F.contains("norm", F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items()]), lambda x: x.isNotNull()).alias("base"),
        F.when(F.col("norm").isNotNull(), _detections(F.col("norm"))).alias("found"),
    )
    rows = found.select(
        "doc_id", "row_no", "n_words",
        F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.try_element_at("places", F.lit(1))["start"].cast("long").alias("first_word"),
        F.try_element_at("places", F.lit(-1))["start"].cast("long").alias("last_word"),
        "base", "others",
        F.explode_outer("found").alias("hit"),
    )
    order = Window.partitionBy("row_no").orderBy("hit.start", F.col("hit.stop").desc(), "hit.rule")
    reached = F.max("hit.stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    alone = F.coalesce(F.col("hit.stop") > reached, F.col("hit").isNotNull())
    labels = F.array_sort(F.array_union(
        F.array_union(F.first("base"), F.first("others")), F.collect_set(F.when(F.col("alone"), F.col("hit.label")))
    ))
    return (
        rows.withColumn("alone", alone)
        .groupBy("row_no")
        .agg(
            *[F.first(c).alias(c) for c in ("doc_id", "n_words", "n_base", "first_word", "last_word")],
            F.array_join(F.array_sort(F.first("base")), ",").alias("base_labels"),
            F.array_join(labels, ",").alias("labels"),
            F.coalesce(F.max(F.when(F.col("alone"), F.col("hit.confidence"))), F.lit(0.0)).alias("score"),
        )
        .drop("row_no")
    )
