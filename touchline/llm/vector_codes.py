"""Vector codes: each vector is cut into parts, and each part is stored as the number of its nearest codebook entry.

The codebooks come from k-means in whole numbers. A part keeps two exact distances, to its own entry and to the
nearest other one, each with the round in which it was measured. All codebooks of earlier rounds are kept, so a later
round knows how far every entry has moved on balance since that stamp. That net way is never longer than the sum of
the single moves, and often much shorter. If the own entry, at its distance plus its way, is still nearer than any
other can have become, the part keeps it unseen; else the own distance is measured anew, and only if that does not
settle it, all entries are compared.

Every round writes vectors and bounds once. What the driver reads back are the sums per codebook entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import discarded, read_table, shared_folder

SCALE = 4_096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
LARGEST = 1 << 27  # scaled components up to here have squared distances that fit 64 bits
NO_OTHER = 1 << 62  # distance to the nearest other entry if there is none

BOUNDS = 5  # own entry, distance to it, its round, distance to the nearest other entry, its round


class Codebooks:
    """The codebooks of every round so far, each an array (part, entry, component)."""

    def __init__(self, history: list[np.ndarray]) -> None:
        self.now, self.round = history[-1], len(history) - 1
        self.moved = np.stack([np.sqrt(((self.now - then) ** 2).sum(2).astype(float)) for then in history])
        self.others_moved = np.zeros_like(self.moved)  # the longest way of any entry but this one
        for entry in range(self.now.shape[1]):
            rest = np.delete(self.moved, entry, axis=2)
            self.others_moved[:, :, entry] = rest.max(2) if rest.shape[2] else 0

    def own_distance(self, values: np.ndarray, part: int, entries: np.ndarray) -> np.ndarray:
        return ((values - self.now[part, entries]) ** 2).sum(1)

    def scan(self, values: np.ndarray, part: int) -> np.ndarray:
        """Bounds of parts after comparing them with all entries; the lower of two equally near entries is taken."""
        distances = ((values[:, None] - self.now[part]) ** 2).sum(2)
        entry, rows = distances.argmin(1), np.arange(len(values))
        own = distances[rows, entry]
        distances[rows, entry] = NO_OTHER
        stamp = np.full(len(values), self.round)
        return np.stack([entry, own, stamp, distances.min(1), stamp], 1)

    def settled(self, part: int, bounds: np.ndarray) -> np.ndarray:
        """Whether the own entry must still be the nearest one, by the bounds and the ways since their rounds."""
        entry, own, own_round, other, other_round = bounds.T
        at_most = np.sqrt(own.astype(float)) + self.moved[own_round, part, entry]
        at_least = np.sqrt(other.astype(float)) - self.others_moved[other_round, part, entry]
        return at_most * (1 + 1e-9) + 1e-6 < at_least

    def assign(self, values: np.ndarray, bounds: np.ndarray | None, measured: bool) -> np.ndarray:
        """Bounds (vector, part, BOUNDS) of this round; `measured` asks for exact distances to all own entries."""
        found = np.empty((*values.shape[:2], BOUNDS), np.int64) if bounds is None else bounds.copy()
        for part in range(values.shape[1]):
            own = values[:, part]
            if bounds is None:
                found[:, part] = self.scan(own, part)
                continue
            now = found[:, part]
            settled = self.settled(part, now)
            again = np.arange(len(own)) if measured else np.flatnonzero(~settled)
            now[again, 1] = self.own_distance(own[again], part, now[again, 0])
            now[again, 2] = self.round
            open_still = again[~(settled[again] | self.settled(part, now[again]))]
            now[open_still] = self.scan(own[open_still], part)
        return found


def _whole(column: pa.Array, parts: int) -> np.ndarray:
    """A column of vectors as whole numbers (vector, part, component)."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths[0])
    if not width or width % parts or (lengths != width).any():
        raise ValueError(f"vectors must all have the same length, a multiple of {parts}")
    if values.dtype.kind == "f":
        values = np.floor(values.astype(float) * SCALE)
        if np.abs(values).max() > LARGEST:
            raise ValueError(f"components beyond {LARGEST // SCALE} have no exact distances")
    return values.astype(np.int64).reshape(len(column), parts, -1)


def _lists(values: np.ndarray) -> pa.Array:
    """One list per row of an array."""
    flat = np.ascontiguousarray(values.reshape(len(values), -1))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()), pa.array(flat.ravel()))


def _round(df: DataFrame, history: list[np.ndarray], parts: int, last: bool) -> DataFrame:
    """Assign all vectors to the newest codebooks. A row without `row` holds a task's sums and counts per entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, kind = Codebooks(history), None
        sums = np.zeros((*codebooks.now.shape[:2], codebooks.now.shape[2] + 1), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            kind, values = batch.schema.field(0).type, _whole(batch.column(1), parts)
            known = _lists_read(batch.column(2), parts) if batch.num_columns > 2 else None
            bounds = codebooks.assign(values, known, last)
            for part in range(0 if last else parts):
                np.add.at(sums[part, :, :-1], bounds[:, part, 0], values[:, part])
                sums[part, :, -1] += np.bincount(bounds[:, part, 0], minlength=sums.shape[1])
            nothing = pa.nulls(len(values), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(values), _lists(bounds), nothing], names=names)
        if kind is not None and not last:
            nothing = pa.nulls(1, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), nothing, nothing, _lists(sums[None])], names=names)

    names = ["row", "vector", "bounds", "sums"]
    kind = df.schema["row"].dataType.simpleString()
    return df.mapInArrow(run, f"row {kind}, vector array<bigint>, bounds array<bigint>, sums array<bigint>")


def _lists_read(column: pa.Array, parts: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), parts, BOUNDS)


def _moved_entries(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries lie in the middle of their parts, rounded down; unused entries stay."""
    totals = state.where(F.col("sums").isNotNull()).select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()
    sums = np.zeros(codebooks.shape[0] * codebooks.shape[1] * (codebooks.shape[2] + 1), np.int64)
    for place, total in totals:
        sums[place] = total
    sums = sums.reshape(*codebooks.shape[:2], -1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)


def vector_codes(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """`vectors` without the vector column but with `code` and `error`, and the codebooks (part, entry, component).

    `code` has two hex digits for each part, the number of its entry; `error` is the squared distance between the
    vector and its entries, in units of 1/4096. Rows whose vector is null or holds a null or non-finite component are
    left out; all other rows stay, repeated ones too. The codebooks start from the vectors with the smallest
    identifiers; with fewer vectors than `entries` they have fewer entries, and without any they are empty. Columns
    named `code` or `error` are replaced. Vectors of different lengths raise an error.
    """
    spark = vectors.sparkSession
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = [c for c in vectors.columns if c not in (vector_column, "code", "error")]
    state = vectors.where(F.col(vector_column).isNotNull() & sound).select(
        F.struct(*others).alias("row"), F.col(vector_column).alias("vector")
    )
    seeds = state.orderBy(F.asc_nulls_last(f"row.{id_column}"), "vector").select("vector").limit(entries).collect()
    if not seeds:
        none = state.select("row.*", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return none, np.zeros((parts, 0, 0), np.int64)
    first = _whole(pa.array([s.vector for s in seeds], pa.list_(pa.float64())), parts)
    history, previous = [first.transpose(1, 0, 2)], None
    for turn in range(rounds + 1):
        path = shared_folder(spark)
        assigned = _round(state, history, parts, turn == rounds)
        assigned.write.parquet(path)
        table = spark.read.schema(assigned.schema).parquet(path)
        if turn < rounds:
            history.append(_moved_entries(table, history[-1]))
        if previous:
            discarded(spark, previous)
        previous, state = path, table.where(F.col("row").isNotNull()).select("row", "vector", "bounds")
    code = [F.lpad(F.lower(F.hex(F.col("bounds")[p * BOUNDS])), 2, "0") for p in range(parts)]
    error = sum((F.col("bounds")[p * BOUNDS + 1] for p in range(1, parts)), F.col("bounds")[1])
    return state.select("row.*", F.concat(*code).alias("code"), error.alias("error")), history[-1]


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings with their errors, the errors summed over each label, and a digest of the codebooks."""
    coded, codebooks = vector_codes(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
