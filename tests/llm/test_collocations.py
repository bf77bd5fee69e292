"""Phrase collocations against plain counting."""

import re
from collections import Counter

import pytest

from gammamap.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, times string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", "x", "y") for i, t in enumerate(rows)], SCHEMA).repartition(4)


def plain_counts(rows, longest):
    counts = Counter()
    for i, text in enumerate(rows):
        lang = "und" if i % 5 == 0 else "en"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang, ""] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang, " ".join(words[j:j + n])) for j in range(len(words) - n + 1))
    return {k: v for k, v in counts.items() if v}


def plain_ranking(counts, longest, least, top):
    ranked = {}
    for (lang, phrase), a in counts.items():
        words = phrase.split(" ")
        if len(words) < 2 or a < least:
            continue
        longer = [v for (x, p), v in counts.items() if x == lang and v >= least and len(words) < p.count(" ") + 1 <= longest
                  and f" {phrase} " in f" {p} "]
        if any(100 * v >= 50 * a for v in longer):
            continue
        parts = [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, _, (x, y) = min((1_000_000 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(parts))
        ranked.setdefault(lang, []).append((-score, -a, phrase.encode(), x, y))
    return sorted((lang, rank, p.decode(), -a, x, y, counts[lang, ""], -score) for lang, found in ranked.items()
                  for rank, (score, a, p, x, y) in enumerate(sorted(found)[:top], 1))


def test_no_texts_give_no_phrases(spark):
    for rows in ([], [None, "", " .\n"]):
        often = collocations.frequent_phrases(collocations.chunk_dictionary(table(spark, rows)))
        assert collocations.collocations(often).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, b = 4_000_000_007, 4_000_000_009
    counts = spark.createDataFrame([("en", "", 9 * b), ("en", "x", b), ("en", "y", b), ("en", "x y", a)], "lang string, phrase string, times long")
    assert collocations.collocations(counts).first().score == 1_000_000 * a * a // (b * b)
