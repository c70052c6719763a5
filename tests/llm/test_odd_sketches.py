"""Near-duplicate components against comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from touchline.llm import odd_sketches

SCHEMA = "doc_id long, text string, part string, component_id string"
WORDS = "amber birch cedar dune ember fjord grove heath inlet jetty knoll larch mesa north ocean pine quarry ridge".split()


def plain_components(texts: dict[int, str | None]) -> set[tuple]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    return {(i, len(s), component[i], component[i] == i) for i, s in sets.items()}


@pytest.fixture(scope="module")
def texts():
    """Copies, one hundred near copies of a text that are mostly too far from each other, and short and empty texts."""
    rng = random.Random(5)
    found = [None, "", " \n", "one", "ONE", "one two", "Ünï one two three four", "üNï one two three four"]
    original = [rng.choice(WORDS) + str(rng.randint(0, 9)) for _ in range(120)]
    for _ in range(100):  # two made-up words in each
        changed = list(original)
        changed[rng.randrange(60)], changed[rng.randrange(60, 120)] = "changed", str(rng.random())
        found.append(" ".join(changed))
    found += [" ".join(original), " ".join(original).upper(), " ".join(rng.choice(WORDS) for _ in range(30_000))]
    for size in (6, 20, 40, 200):
        words = [rng.choice(WORDS) for _ in range(size)]
        found += [" ".join(words), " ".join([*words, "more"]), " ".join(words[1:]), " ".join(words[size // 5 :])]
    ids = rng.sample(range(10**12), len(found))
    return dict(zip(ids, found, strict=True))


@pytest.mark.parametrize("chunk", [odd_sketches.CHUNK_DOCUMENTS, 10])
def test_components(spark, texts, monkeypatch, chunk):
    """Small chunks deal the near copies out to many tasks."""
    monkeypatch.setattr(odd_sketches, "CHUNK_DOCUMENTS", chunk)
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in texts.items()] + [(None, "one", "", "")], SCHEMA).repartition(4)
    assert {tuple(r) for r in odd_sketches.near_duplicate_components(docs).collect()} == plain_components(texts)


def test_empty_table(spark):
    assert odd_sketches.near_duplicate_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_sets_meet_in_a_band_and_have_close_sketches():
    """Made-up sets just at the similarity: 17 of 20 shingles shared."""
    rng, missed = np.random.default_rng(1), 0
    for _ in range(2_000):
        grams = rng.integers(0, 1 << 63, 200, np.uint64)
        both = np.stack([odd_sketches.minima(grams[:185]), odd_sketches.minima(grams[15:])])
        keys, sketches = odd_sketches.band_keys(both), odd_sketches.odd_sketches(both)
        close = np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= odd_sketches.most_differences()
        missed += not (close and (keys[0] == keys[1]).any())
    assert missed <= 4


def test_shingles_do_not_cross_texts():
    alone = [odd_sketches.shingles(pa.array([t]))[0].tolist() for t in ("a b c d e f", "", None, "g h", "A  b\tc d e f ")]
    together = odd_sketches.shingles(pa.array(["a b c d e f", "", None, "g h", "A  b\tc d e f "]))
    assert [s.tolist() for s in together] == alone
    assert [len(s) for s in alone] == [2, 0, 0, 1, 2]
    assert alone[0] == alone[4]
