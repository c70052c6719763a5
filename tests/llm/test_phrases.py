"""Collocations against counting every phrase of every length in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from touchline.llm.phrases import collocations, phrase_counts, top_collocations

SCHEMA = "lang string, text string, n long, phrase string"


def plain_counts(rows, longest: int) -> dict[str, Counter]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^ \t]+", piece)
            for length in range(longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + length]) for i in range(len(words) - max(length, 1) + 1))
    return counts


def plain_collocations(rows, longest: int, least: int, covered: int):
    for lang, counts in plain_counts(rows, longest).items():
        common = {p: n for p, n in counts.items() if n >= least and len(p) > 1}
        for phrase, a in common.items():
            size = len(phrase)
            holders = [n for p, n in common.items() if len(p) > size and any(p[i : i + size] == phrase for i in range(len(p)))]
            if all(100 * n < covered * a for n in holders):
                cuts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, size)]
                score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                yield lang, " ".join(phrase), a, left, right, counts[()], score


@pytest.fixture(scope="module")
def rows():
    """Texts made up of few words, so that phrases recur, with odd spacing, empty pieces and missing values."""
    rng = random.Random(12)
    words = ["Amber", "birch", "CEDAR", "dune", "Ünï", "a", "a", "x y", "fjord"]
    texts = [None, "", " ,, \n", "a a a a a a", "one"]
    for _ in range(300):
        gaps = [rng.choice([" ", " ", " ", "\t", ", ", ".", "\r\n", "  "]) for _ in range(rng.randint(1, 40))]
        texts.append("".join(rng.choice(words) + g for g in gaps))
    texts += ["amber birch cedar dune fjord grove"] * 20
    return [(["en", "de", None][i % 3], t, i, "own") for i, t in enumerate(texts)]


@pytest.mark.parametrize("longest", [2, 3, 5])
def test_counts_follow_from_longest_sequences(spark, rows, longest):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = {(g, " ".join(p), n) for g, c in plain_counts(rows, longest).items() for p, n in c.items() if n >= 10 or not p}
    assert {(r.lang, r.phrase, r.n) for r in phrase_counts(docs, longest).collect()} == expected


@pytest.mark.parametrize(("longest", "least", "covered"), [(3, 10, 50), (4, 5, 80), (2, 10, 50)])
def test_collocations(spark, rows, longest, least, covered):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in collocations(docs, longest, least, covered).collect())
    assert found == sorted(plain_collocations(rows, longest, least, covered))
    assert found


def test_ranks_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    top = top_collocations(docs, most=4).where("lang = 'en'").orderBy("rank").collect()
    best = sorted((r for r in plain_collocations(rows, 3, 10, 50) if r[0] == "en"), key=lambda r: (-r[6], -r[2], r[1].encode()))
    assert [(r.rank, r.phrase) for r in top] == [(i + 1, r[1]) for i, r in enumerate(best[:4])]
    assert top_collocations(docs.limit(0)).count() == 0
