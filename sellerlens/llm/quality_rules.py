"""Rule-based quality filter as a short-circuit cascade.

Every document gets its base counts. The remaining rules run one after the
other and stop at the first that rejects. Their order is chosen from a
sample: rules that reject much for little time come first. The order changes
only the cost, never the verdict.

Everything is written with Spark SQL functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.tables import stored

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
SAMPLE_ROWS = 2000


def rejection_rules() -> dict[str, Column]:
    """Rules by name over ``text`` and its counts; true means that the text is rejected."""
    text, n_words = F.col("text"), F.col("n_words")

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def share(pattern: str, most: float) -> Column:
        """More matches than ``most`` for every word."""
        return count(pattern) > n_words * most

    def any_of(*parts: str) -> Column:
        return reduce(or_, [F.contains(text, F.lit(p)) for p in parts])

    return {
        # Spam and broken tables: a symbol for every four words.
        "symbols": F.col("n_symbols") * 4 > n_words,
        # Words of under two or over thirty characters on average.
        "word_length": ~F.col("word_chars").between(2 * n_words, 30 * n_words),
        # A repeated line for every ten words.
        "repeated_lines": F.col("n_dup_lines") * 10 > n_words,
        # More capitals than small letters.
        "capitals": count("[A-Z]") > count("[a-z]"),
        # Over a third of the characters are digits.
        "digits": count("[0-9]") * 3 > F.length(text),
        # One line in three breaks off.
        "cut_lines": F.contains(text, F.lit("...\n")) & (count(r"\.\.\.\n") * 3 > count("\n")),
        # Placeholder text.
        "placeholders": any_of("orem ipsum", "TODO: write", "[insert ", "Your text here"),
        # Markup left over from a page.
        "markup": any_of("</div>", "</span>", "</td>", "<script", "<style", "&nbsp;&nbsp;"),
        # Templates that nobody filled in.
        "templates": any_of("{{", "{%", "<%=", "${"),
        # Program code in place of prose.
        "code": any_of("javascript:", "function(", "var _", "document.getElementById", "#include <"),
        # Messages of a site in place of its page.
        "site_messages": (n_words < 100) & text.rlike(
            r"(?i)(enable javascript|page not found|access denied|verify you are human|session has expired|cookies are disabled)"
        ),
        # Text decoded with the wrong character set.
        "wrong_encoding": any_of("\ufffd\ufffd", "Ã©", "Ã¨", "Ã¼", "Ã¶", "Ã¤", "â€™", "â€œ"),
        # Control characters, as in binary data.
        "control_characters": text.rlike(r"[\x00-\x08\x0E-\x1F]{2}"),
        # A link for every ten words.
        "links": F.contains(text, F.lit("://")) & share("https?://", 0.1),
        # A mail address for every ten words.
        "addresses": F.contains(text, F.lit("@")) & share(r"[\w.]@[\w-]", 0.1),
        # Menus and breadcrumbs: a separator for every five words.
        "menus": share("[»›•·→]", 0.2),
        # Lists: most lines begin with a bullet.
        "bullets": (count("\n") >= 5) & (count(r"(?m)^[ \t]*[-*•·–] ") * 10 > (count("\n") + 1) * 9),
        # One character many times over, as in drawn lines.
        "long_runs": text.rlike(r"([^\s.0])\1{29}"),
        # Shouting: an exclamation or question mark for every four words.
        "shouting": share("[!?]", 0.25),
        # Keyword lists: a comma after nearly every word, and no sentence.
        "keyword_lists": (n_words >= 20) & share(",", 0.8) & ~text.rlike(r"[.!?]\s"),
        # Hex dumps and keys: a long word of hex digits for every ten words.
        "hex_dumps": share(r"\b(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{16,}\b", 0.1),
        # Hardly any letters.
        "few_letters": count(r"\p{L}") * 2 < F.col("word_chars"),
    }


def rule_sample(docs: DataFrame, rows: int = SAMPLE_ROWS, seed: int = 42) -> DataFrame:
    """About ``rows`` random documents that pass the base rules, with their counts.

    Base rules come before the cascade, so its rules only meet what passes them.
    """
    share = min(1.0, 1.5 * rows / max(docs.count(), 1))
    counted = quality_counts(docs.sample(share, seed))
    return stored(counted.filter(~base_failure()).limit(rows), "rule-sample")


def base_failure() -> Column:
    """Whether a text has under ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rule_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules, the highest rejection per second first.

    Each rule is timed on the same documents, less the time that reading them
    takes. Rules that reject nothing come last, the cheapest first.
    """

    def timed(test: Column) -> tuple[float, int]:
        start = time.perf_counter()
        hits = sample.agg(F.count_if(test)).first()[0]
        return time.perf_counter() - start, hits

    idle = min(timed(F.length("text") < 0)[0] for _ in range(3))
    score = {}
    for name, rule in rules.items():
        took, hits = timed(rule)
        score[name] = ((hits or 1e-3) / max(took - idle, 1e-3), name)
    return sorted(score, key=score.get, reverse=True)


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """Whether a text passes all rules; none is evaluated after one has rejected it."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name], False).otherwise(verdict)
    return verdict


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur at least twice in the same text.

    Windows are compared by 64-bit hashes. Most texts repeat none, which a
    distinct count shows; only the others have their windows sorted.
    """
    n = F.array_size(words)
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]),
    )

    def places(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(s: Column) -> Column:
            def again(x: Column, j: Column) -> Column:
                return F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))

            return F.array_sort(F.transform(F.filter(s, again), lambda x: x["i"]))

        return _let(pairs, twice)

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, j: F.least(F.get(at, j + 1) - p, F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        return F.when(F.array_size(F.array_distinct(hashes)) == F.array_size(hashes), 0).otherwise(_let(places(hashes), covered))

    return F.when(n > WINDOW, _let(windows, count)).otherwise(0)


def quality_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the base counts of every document; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, BLANK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = _let(lines, lambda x: F.array_size(x) - F.array_size(F.array_distinct(x)))
    counted = _let(words, lambda w: F.struct(F.array_size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")))
    return docs.select(
        "doc_id", text.alias("text"), counted.alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeats.cast("long").alias("n_dup_lines"),
    ).select(
        "doc_id", "text", F.col("words.n").cast("long").alias("n_words"),
        F.col("words.chars").cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
        F.col("words.repeated").cast("long").alias("n_repeat_words"),
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed`` marks texts of under ten words and those in which over a
    fifth of the words stand in repeated windows of five. ``kept`` is false
    for them, else it is the verdict of the cascade. Null and empty texts
    have no words and fail. Repeated rows are judged alike. A very long text
    takes about a hundred times its size in one task's memory.
    """
    rules = rejection_rules()
    order = rule_order(rule_sample(docs), rules)
    return (
        quality_counts(docs).withColumn("base_failed", base_failure())
        .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(cascade(rules, order)))
        .drop("text")
    )
