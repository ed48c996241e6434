"""Phrase mining against plain counting."""

import re
from collections import Counter, defaultdict

from pulsekpi.llm.collocations import collocations, phrase_counts

LOWER = {upper: upper + 32 for upper in range(65, 91)}


def plain(rows, longest=3, at_least=10, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        parts = ((p[i : i + k], a) for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1))
        absorbed = {part for part, a in parts if part in phrases and 100 * a >= 50 * phrases[part]}
        ranked = []
        for p in phrases.keys() - absorbed:
            a = phrases[p]
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


# Made-up texts with repeated phrases, odd spaces and marks, letters beyond ASCII and missing values.
ROWS = [
    ("New York is big. new york is OLD, new\tyork", "en"),
    ("a b c a b c a  b\nc d", "en"),
    ("É é É é. É é", None),
    ("É é", "und"),
    ("b c", "en"),
    (None, "en"),
    ("", None),
    (" .,; ", "xx"),
    ("x y " * 40 + "zz", "de"),
]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1) for row in rows], "text string, lang string, phrase string, a int")


def test_phrases_match_plain_counts(spark):
    rows = ROWS * 6
    for longest, at_least, top in ((3, 10, 2000), (2, 6, 3), (4, 12, 50)):
        got = collocations(frame(spark, rows).repartition(3), longest, at_least, top=top).collect()
        want = plain(rows, longest, at_least, top)
        assert len(want) > 3
        assert sorted(map(tuple, got)) == want


def test_no_rows_without_documents(spark):
    assert collocations(frame(spark, [])).count() == 0


def test_windows_are_counted_once(spark):
    """The longest phrases and their beginnings come from the same shuffle."""
    counts = phrase_counts(frame(spark, ROWS * 6).select("text", "lang").dropna(), 3, 10)
    counts.collect()
    plan = counts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan
