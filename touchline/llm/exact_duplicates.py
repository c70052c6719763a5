"""Exact deduplication of texts with compressed radix tries.

Two texts are equal when they are identical after lower-casing A-Z only. Equality is decided on the
full byte strings, which are inserted into Patricia tries: a terminal node holds the identifier of the
row that stays and the number of copies. Work is bounded at both ends:

- Each Arrow batch is combined in a trie of its own before the shuffle, so a text that makes up a
  third of all rows is sent once per batch, not once per row.
- The remaining texts are dealt by length and content hash and sorted by both. A trie covers one run
  of equal length and leading hash bits, and is emitted and dropped when the run ends; Spark's sort
  does the spilling.

Members find their group through the SHA-256 of their text in a join of narrow rows, which adaptive
execution splits where one text is very frequent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import read_table

RUN_BITS = 8  # leading hash bits that one trie covers, within one text length


class RadixTrie:
    """Byte strings in a compressed trie. A node is [edges by first byte, owner, copies]; copies 0: no text ends there."""

    def __init__(self) -> None:
        self.root: list = [{}, None, 0]

    def insert(self, key: bytes, owner: int | None, copies: int) -> None:
        """Count `copies` of `key`; its owner is the largest identifier seen, null only if all are."""
        node, at = self.root, 0
        while at < len(key):
            edge = node[0].get(key[at])
            if edge is None:
                child = [{}, None, 0]
                node[0][key[at]] = (key[at:], child)
                node = child
                break
            label, child = edge
            if not key.startswith(label, at):
                shared = _shared(label, key, at)
                middle = [{label[shared]: (label[shared:], child)}, None, 0]
                node[0][key[at]] = (label[:shared], middle)
                label, child = label[:shared], middle
            node, at = child, at + len(label)
        if owner is not None and (node[1] is None or owner > node[1]):
            node[1] = owner
        node[2] += copies

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        stack = [(self.root, b"")]
        while stack:
            (edges, owner, copies), key = stack.pop()
            if copies:
                yield key, owner, copies
            stack.extend((child, key + label) for label, child in edges.values())


def _shared(label: bytes, key: bytes, at: int) -> int:
    """Length of the common prefix of `label` and `key[at:]`, by bisection over slice comparisons."""
    low, high = 0, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def _normal(text: str | None) -> bytes:
    return (text or "").encode().lower()  # bytes.lower changes A-Z only


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different text of a batch."""
    for batch in batches:
        trie = RadixTrie()
        for owner, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            trie.insert(_normal(text), owner, 1)
        rows = list(trie.items())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([len(key) for key, _, _ in rows], pa.int64()),
                pa.array([xxhash.xxh3_64_intdigest(key) >> (64 - RUN_BITS) for key, _, _ in rows], pa.int64()),
                pa.array([key for key, _, _ in rows], pa.binary()),
                pa.array([owner for _, owner, _ in rows], pa.int64()),
                pa.array([copies for _, _, copies in rows], pa.int64()),
            ],
            names=["n_bytes", "run", "key", "owner", "copies"],
        )


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different text of a sorted partition."""
    trie, current = RadixTrie(), None

    def finished() -> pa.RecordBatch:
        rows = list(trie.items())
        return pa.RecordBatch.from_arrays(
            [
                pa.array([hashlib.sha256(key).hexdigest() for key, _, _ in rows], pa.string()),
                pa.array([owner for _, owner, _ in rows], pa.int64()),
                pa.array([copies for _, _, copies in rows], pa.int64()),
            ],
            names=["text_sha256", "keep_id", "group_size"],
        )

    for batch in batches:
        for n_bytes, run, key, owner, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (n_bytes, run) != current:
                if current is not None:
                    yield finished()
                trie, current = RadixTrie(), (n_bytes, run)
            trie.insert(key, owner, copies)
    if current is not None:
        yield finished()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(_normal(text)).hexdigest() for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string())], names=["doc_id", "text_sha256"])


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    The row with the largest identifier of a group stays. A null text counts as empty. Rows that repeat an
    identifier and a text stay or go together. A null identifier stays only where its whole group has none.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    owners = (
        rows.mapInArrow(_combine, "n_bytes long, run long, key binary, owner long, copies long")
        .repartition("n_bytes", "run")
        .sortWithinPartitions("n_bytes", "run")
        .mapInArrow(_owners, "text_sha256 string, keep_id long, group_size long")
    )
    members = rows.mapInArrow(_digests, "doc_id long, text_sha256 string")
    return members.join(owners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs`, all columns, without the rows that `duplicate_groups` does not keep. Rows without an identifier stay."""
    dropped = duplicate_groups(docs, id_column, text_column).where(~F.col("kept") & F.col("doc_id").isNotNull())
    dropped = dropped.select(F.col("doc_id").alias("_dropped_id")).distinct()
    return docs.join(dropped, docs[id_column] == dropped["_dropped_id"], "left_anti")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays and how many copies there are."""
    return duplicate_groups(read_table(spark, folder, "documents"))
