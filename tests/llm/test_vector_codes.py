"""Vector codes against k-means that compares every part with every entry in every round."""

from __future__ import annotations

import numpy as np
import pytest

from touchline.llm.vector_codes import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = np.floor(vectors.astype(float) * 4096).astype(int).reshape(len(vectors), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distances = ((values[:, :, None] - books) ** 2).sum(3)
        nearest = distances.argmin(2)
        if turn < rounds:
            for part in range(parts):
                for entry in set(nearest[:, part].tolist()):
                    own = values[nearest[:, part] == entry, part]
                    books[part, entry] = own.sum(0) // len(own)
    return nearest, distances.min(2).sum(1), books


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, repeated vectors, ties, and rows without a usable vector."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    found = [(centres[i % 6] + rng.normal(size=16) / 9).astype(np.float32).tolist() for i in range(400)]
    found += [found[7]] * 30 + [[0.0] * 16] * 5
    bad = [None, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    rows = [(i * 3, v, i % 4 or None, "own") for i, v in enumerate(bad + found)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(8, 16, 6), (4, 5, 3), (2, 1, 2)])
def test_codes_equal_plain_k_means(vectors, parts, entries, rounds):
    coded, books = vector_codes(vectors, parts=parts, entries=entries, rounds=rounds)
    rows = sorted(vectors.collect(), key=lambda r: r.vec_id)[4:]
    nearest, errors, expected = plain_codes(np.array([r.embedding for r in rows], np.float32), parts, entries, rounds)
    assert np.array_equal(books, expected)
    codes = {r.vec_id: ("".join(f"{x:02x}" for x in n), int(e), r.label) for r, n, e in zip(rows, nearest, errors, strict=True)}
    assert {r.vec_id: (r.code, r.error, r.label) for r in coded.collect()} == codes


def test_few_or_no_vectors(spark, vectors):
    none, books = vector_codes(vectors.where("vec_id < 0"))
    assert (none.count(), books.size, none.columns) == (0, 0, ["vec_id", "label", "code", "error"])
    coded, books = vector_codes(vectors.where("vec_id < 21"))
    assert books.shape == (8, 3, 2)
    assert [r.error for r in coded.collect()] == [0, 0, 0]


def test_vectors_of_other_lengths_are_refused(spark):
    mixed = spark.createDataFrame([(1, [1.0] * 8, 1, ""), (2, [1.0] * 16, 1, "")], SCHEMA)
    with pytest.raises(ValueError, match="same length"):
        vector_codes(mixed)
