"""Near-duplicate documents by odd sketches: Jaccard similarity of five-word shingles of at least 0.85.

1. Each document gets MinHashes of its shingles. Bands of them name the buckets in which similar documents meet, and all
   MinHashes are folded into a bitmap in which each flips one bit. Equal ones cancel out between two bitmaps, so the bits
   set in their XOR tell how many differ, most precisely where few do. Documents with the same shingles go on as one.
2. Every document is tied to the smallest identifier of each bucket. What hangs together is a part, and every similar
   pair lies within one. Parts are dealt in chunks, so a task holds a bounded number of shingles.
3. Within a chunk, pairs whose bitmaps are close are verified on the full shingle sets, unless links have already joined
   them. Chunks of a large part also hold its most central documents, to which most near copies are linked at once.
   Only what these leave apart from the largest component meets the other chunks, so a large group of near copies is
   read a few times, not once for each of its chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.near_duplicates import connected
from touchline.llm.tables import read_table, written
from touchline.llm.words import chunks, split

GAPS = b" \t\n\x0b\x0c\r"
SHINGLE = 5  # words
SIMILARITY = 85  # percent
HASHES = 96
BANDS, BAND_HASHES = 64, 10  # bands share hashes; a pair just at the similarity meets with probability 0.9998
BITS = 512
CHUNK_DOCUMENTS, CHUNK_SHINGLES = 512, 1_000_000
HUBS = 8  # central documents of a large part

_RNG = np.random.default_rng(13)
_FACTORS = _RNG.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _RNG.integers(0, 1 << 63, HASHES, np.uint64)
_BANDS = np.stack([_RNG.choice(HASHES, BAND_HASHES, replace=False) for _ in range(BANDS)])
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD[1]
    return h ^ (h >> np.uint64(29))


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of the different shingles of each text, sorted. A text of fewer words is one shingle, without words none."""
    found = split(texts, GAPS)
    coded = found.words.dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.as_buffer()) for w in coded.dictionary), np.uint64, len(coded.dictionary))
    words, count = hashes[coded.indices.to_numpy()], len(found.words)
    grams, whole = np.zeros(count, np.uint64), np.ones(count, bool)
    for step in range(SHINGLE):
        stop = max(0, count - step)
        inside = np.zeros(count, bool)
        inside[:stop] = found.text[:stop] == found.text[step:]
        grams[inside] = _mixed(grams[inside] + _ODD[0]) + words[np.flatnonzero(inside) + step]
        whole &= inside
    cuts = np.searchsorted(found.text, np.arange(len(texts) + 1))
    result = []
    for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        result.append(np.unique(_mixed(grams[start : max(start + 1, stop - SHINGLE + 1)])) if stop > start else np.zeros(0, np.uint64))
    return result


def minima(grams: np.ndarray) -> np.ndarray:
    found = np.full(HASHES, np.iinfo(np.uint64).max)
    for i in range(0, len(grams), 512):  # stays in the processor's cache
        np.minimum(found, ((grams[i : i + 512, None] * _FACTORS) ^ _MASKS).min(0), out=found)
    return found


def band_keys(minhashes: np.ndarray) -> np.ndarray:
    """One signed 64-bit key for each band of each row of MinHashes."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(minhashes), BANDS))
    for i in range(BAND_HASHES):
        keys = _mixed(keys + _ODD[0]) + minhashes[:, _BANDS[:, i]]
    return _mixed(keys).view(np.int64)


def odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    """A bitmap for each row of MinHashes, in which each of them flips a bit."""
    places = _mixed(minhashes + np.arange(HASHES, dtype=np.uint64) * _ODD[0]) % np.uint64(BITS)
    places = places.astype(np.int64) + np.arange(len(minhashes))[:, None] * BITS
    flips = np.bincount(places.ravel(), minlength=len(minhashes) * BITS).reshape(-1, BITS)
    return np.packbits(flips % 2 == 1, axis=1)


def most_differences(similarity: float = SIMILARITY / 100) -> int:
    """Bits in which the sketches of a similar pair differ at most, five deviations beyond the mean."""
    hashes = 2 * (HASHES * (1 - similarity) + 5 * np.sqrt(HASHES * similarity * (1 - similarity)))
    return int(np.ceil(BITS / 2 * (1 - np.exp(-2 * hashes / BITS)))) + 5


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, 1):
            sets = shingles(part.column(1))
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            first = {d: i for i, d in reversed([*enumerate(digests)])}  # copies side by side are hashed once
            order = {d: k for k, d in enumerate(first)}
            stacked = np.stack([minima(sets[i]) for i in first.values()])
            places = np.array([order[d] for d in digests])
            keys, sketches = band_keys(stacked)[places], odd_sketches(stacked)[places]
            offsets = pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(keys.ravel())),
                    pa.array([s.tobytes() for s in sketches], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "digest", "bands", "sketch"],
            )


def _sketches(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _central(table: pa.Table) -> pa.Table:
    """The document of a chunk whose sketch is nearest to all others, and its mean distance. Linear in the documents."""
    bits = np.unpackbits(_sketches(table["sketch"]).view(np.uint8), axis=1).astype(np.int64)
    ones = bits.sum(0)
    distances = (bits * (len(bits) - ones) + (1 - bits) * ones).sum(1)
    best = int(distances.argmin())
    return pa.table({"part": table["part"][:1], "hub": table["doc_id"][best : best + 1], "distance": [distances[best] / len(bits)]})


def _linked(table: pa.Table) -> pa.Table:
    """Edges that join all documents of a chunk that links connect.

    `component` numbers what is joined already. Only rows with `searches` look for links, central ones first.
    """
    table = table.sort_by("doc_id")
    ids, searches, hubs = (table[c].to_numpy() for c in ("doc_id", "searches", "hub"))
    sketches, most = _sketches(table["sketch"]), most_differences()
    sets = [s for part in table.select(["text"]).combine_chunks().to_batches() for c in chunks(part, 0) for s in shingles(c.column(0))]
    sizes = np.array([len(s) for s in sets])
    known = np.unique(table["component"].to_numpy(), return_index=True, return_inverse=True)
    component = known[1][known[2]]  # the first place of each component names it
    before = component.copy()
    left = np.ones(len(ids), bool)
    for x in sorted(np.flatnonzero(searches).tolist(), key=lambda i: not hubs[i]):
        left[x] = False
        others = left & (component != component[x])
        others &= 100 * np.minimum(sizes, sizes[x]) >= SIMILARITY * np.maximum(sizes, sizes[x])
        others = np.flatnonzero(others)
        others = others[np.bitwise_count(sketches[others] ^ sketches[x]).sum(1, dtype=np.int64) <= most]
        for y in others.tolist():
            if component[y] != component[x]:
                shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * shared >= SIMILARITY * (sizes[x] + sizes[y] - shared):
                    low, high = sorted((component[x], component[y]))
                    component[component == high] = low
    joined = np.flatnonzero(component != before)
    return pa.table({"a": ids[joined], "b": ids[component[joined]]})


EDGES = "a bigint, b bigint"


def _rest_links(texts: DataFrame, dealt: DataFrame, edges: DataFrame) -> DataFrame:
    """Links of documents in large parts that are outside the largest component of their part."""
    found = connected(edges).withColumnRenamed("id", "doc_id").withColumnRenamed("part", "component")
    members = dealt.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    members = written(members.select("doc_id", "part", "chunk", "chunks", "component"))
    sizes = members.groupBy("part", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("part").agg(F.max_by("component", "size").alias("largest"), F.sum("size").alias("all"), F.max("size").alias("most"))
    left = largest.where(F.col("most") < F.col("all")).withColumn("turns", F.ceil((F.col("all") - F.col("most")) / CHUNK_DOCUMENTS))
    members = members.join(left, "part").withColumn("turns", F.col("turns").cast("int"))
    outside = members.where(F.col("component") != F.col("largest"))
    turn = F.pmod(F.xxhash64("doc_id", F.lit(1)), "turns").cast("int").alias("turn")
    searching = outside.select("doc_id", "part", "component", turn, F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    searched = members.select("doc_id", "part", "component", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), "chunk")
    both = searching.withColumn("searches", F.lit(True)).unionByName(searched.withColumn("searches", F.lit(False)))
    rows = both.groupBy("doc_id", "part", "component", "turn", "chunk").agg(F.max("searches").alias("searches"))
    return rows.withColumn("hub", F.lit(False)).join(texts, "doc_id").groupBy("part", "turn", "chunk").applyInArrow(_linked, EDGES)


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text; other columns are not read): doc_id, n_shingles, component_id, kept.

    Words are what stands between white space, in lower case as far as A-Z goes. Two documents are linked if they share at
    least 85 percent of all their different five-word shingles. `component_id` is the smallest identifier that links lead
    to, its own included, and `kept` marks the document that has it. A null text counts as empty; a document without
    words is linked with nothing, and one with fewer than five is a single shingle. Rows without an identifier are left
    out. Rows that share one are taken for the same document.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    signed = written(rows.mapInArrow(_signed, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch binary"))
    sets = written(signed.where(F.col("n_shingles") > 0).groupBy("digest").agg(F.min("doc_id").alias("set_id")))
    firsts = signed.join(sets, (signed["digest"] == sets["digest"]) & (signed["doc_id"] == sets["set_id"]), "left_semi")

    # Joins with the hint have the same plan at every size.
    keys = firsts.select("doc_id", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")).where(F.col("size") > 1)
    met = keys.join(buckets.hint("merge"), "key").where(F.col("doc_id") != F.col("first")).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    parts = written(connected(written(met.distinct())).join(firsts.select(F.col("doc_id").alias("id"), "n_shingles", "sketch"), "id"))

    by_size = F.greatest(F.count("*") / CHUNK_DOCUMENTS, F.sum("n_shingles") / CHUNK_SHINGLES)
    sizes = parts.groupBy("part").agg(F.ceil(by_size).cast("int").alias("chunks"))
    dealt = parts.join(sizes, "part").withColumnRenamed("id", "doc_id")
    dealt = written(dealt.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int")).drop("n_shingles"))
    large = dealt.where(F.col("chunks") > 1)
    central = large.groupBy("part", "chunk").applyInArrow(_central, "part bigint, hub bigint, distance double")
    nearest = F.row_number().over(Window.partitionBy("part").orderBy("distance", "hub"))
    hubs = central.withColumn("place", nearest).where(F.col("place") <= HUBS).select(F.col("hub").alias("doc_id"))
    every = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    guests = large.join(hubs, "doc_id").select("doc_id", "part", every, F.lit(True).alias("hub"))
    placed = dealt.select("doc_id", "part", "chunk", F.lit(False).alias("hub")).unionByName(guests)
    placed = placed.groupBy("doc_id", "part", "chunk").agg(F.max("hub").alias("hub"))
    placed = placed.select("*", F.col("doc_id").alias("component"), F.lit(True).alias("searches"))

    texts = written(rows.join(dealt.select("doc_id", "sketch").hint("merge"), "doc_id"))
    edges = written(placed.join(texts, "doc_id").groupBy("part", "chunk").applyInArrow(_linked, EDGES))
    if not large.isEmpty():
        of_large = edges.join(large.select(F.col("doc_id").alias("a")), "a", "left_semi")
        edges = edges.union(written(_rest_links(texts, large.drop("sketch"), of_large)))
    joined = connected(edges).select(F.col("id").alias("set_id"), "part")
    components = sets.join(joined, "set_id", "left").select("digest", F.coalesce("part", "set_id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "digest").join(components, "digest", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates of every document."""
    return near_duplicate_components(read_table(spark, folder, "documents"))
