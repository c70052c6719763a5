"""Near-duplicate texts: Jaccard similarity of word n-grams of at least 0.8, found with a MinHash LSH forest.

1. Texts with the same words are one text from here on.
2. Every tree of the forest labels a text with MinHashes. Two texts meet where they share a prefix of the
   label; `prefix_length` shortens it from the full length until enough similar pairs meet in some tree.
   Sorting by tree and prefix puts the texts below one trie node side by side, and a bit sketch of all
   MinHashes sorts out most pairs that met by chance. What leaves a node is a forest of edges, at most
   one for each text, not all its pairs. A large node is dealt in blocks: each gathers its texts around a few
   leaders, and then the leaders of all blocks are compared. The number of places in which sketches differ is a
   distance, so leaders further apart than the limit and both their radii have no close texts between them.
3. The connected parts of these edges hold every candidate pair. Their texts are brought together in
   blocks, and every pair is verified on the n-grams themselves. A large part is dealt as many pairs of
   blocks, so no task gets an unbounded group, and only counts and a forest of true links leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import read_table, written

WORDS = 5
SIMILARITY = 0.8
TREES = 24
LONGEST_PREFIX = 16
RECALL = 0.995  # of pairs just at the similarity
BLOCK = 512  # texts compared with each other in one task
KNOWN_WORDS = 200_000  # word hashes that a task keeps

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63], np.uint64)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES) -> int:
    """The longest label prefix with which similar texts still meet in some tree as often as `recall` asks."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode())
        return value


_WORD_HASHES = _WordHashes()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX[1]
    return h ^ (h >> np.uint64(29))


def ngrams(text: str, words: int = WORDS) -> np.ndarray:
    """Hashes of a text's word n-grams, repeats included; a shorter text is one n-gram, an empty one too."""
    if len(_WORD_HASHES) > KNOWN_WORDS:
        _WORD_HASHES.clear()
    split = text.lower().split()
    h = np.fromiter(map(_WORD_HASHES.__getitem__, split), np.uint64, len(split))
    count = max(1, len(h) - words + 1)
    found = np.zeros(count, np.uint64)
    for i in range(min(words, len(h))):
        found = _mixed(found + _MIX[0]) + h[i : i + count]
    return _mixed(found)


class Forest:
    """MinHash labels and sketches for texts."""

    def __init__(self, trees: int = TREES, length: int | None = None) -> None:
        self.trees, self.length = trees, length or prefix_length(trees=trees)
        rng = np.random.default_rng(7)
        size = self.trees * self.length
        self.factors = rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2) + np.uint64(1)
        self.masks = rng.integers(0, 1 << 63, size, np.uint64)

    def minima(self, grams: np.ndarray) -> np.ndarray:
        found = np.full(len(self.factors), np.iinfo(np.uint64).max)
        for i in range(0, len(grams), 512):  # stays in the processor's cache
            np.minimum(found, ((grams[i : i + 512, None] * self.factors) ^ self.masks).min(0), out=found)
        return found

    def labels(self, minima: np.ndarray) -> np.ndarray:
        """One signed 64-bit label per tree, for rows of minima."""
        parts = minima.reshape(len(minima), self.trees, self.length)
        label = np.zeros(parts.shape[:2], np.uint64)
        for i in range(self.length):
            label = _mixed(label + _MIX[2]) + parts[:, :, i]
        return _mixed(label).view(np.int64)

    @staticmethod
    def sketches(minima: np.ndarray) -> np.ndarray:
        """Two bits of every minimum, as two planes of bytes, each filled up to whole 64-bit words."""
        h = _mixed(minima)
        planes = [np.packbits((h >> np.uint64(i)) & np.uint64(1) != 0, axis=1) for i in (40, 41)]
        fill = -planes[0].shape[1] % 8
        return np.concatenate([np.pad(p, ((0, 0), (0, fill))) for p in planes], 1)


def _most_differences(size: int) -> int:
    """Differing places up to which two sketches may belong to similar texts, four deviations beyond the mean."""
    p = 0.75 * (1 - SIMILARITY)
    return int(np.ceil(size * p + 4 * np.sqrt(size * p * (1 - p))))


class Parts:
    """Union-find over 0..n-1."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)  # the smallest place stands for its part


def _differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many places each sketch of `a` differs from each of `b`."""
    half, differ = a.shape[1] // 2, a[:, None] ^ b[None]
    return np.bitwise_count(differ[:, :, :half] | differ[:, :, half:]).sum(2, dtype=np.int64)


def _node_edges(ids: np.ndarray, sketches: np.ndarray, radii: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Edges from texts of one trie node to the smallest identifier that close sketches connect them with.

    Nodes of other trees mostly name the same smallest identifiers, so few different edges remain. A text that
    leads others has their distance as its radius.
    """
    rest = np.argsort(ids)
    while len(rest):
        first, front, rest = int(ids[rest[0]]), rest[:1], rest[1:]
        while len(front) and len(rest):
            now, near = front[:BLOCK], np.zeros(len(rest), bool)
            for i in range(0, len(rest), BLOCK):
                part = rest[i : i + BLOCK]
                near[i : i + BLOCK] = (_differences(sketches[now], sketches[part]) <= most + radii[now, None] + radii[part]).any(0)
            yield from ((x, first) for x in ids[rest[near]].tolist())
            front, rest = np.concatenate([front[BLOCK:], rest[near]]), rest[~near]


def _gathered(ids: np.ndarray, sketches: np.ndarray, most: int) -> Iterator[tuple[int, int | None, bytes | None, int | None]]:
    """Edges from texts to their leaders, and each leader with its sketch and radius."""
    rest = np.argsort(ids)
    while len(rest):
        leader, rest = rest[0], rest[1:]
        differ = _differences(sketches[leader : leader + 1], sketches[rest])[0]
        near = differ <= most // 2
        yield from ((x, int(ids[leader]), None, None) for x in ids[rest[near]].tolist())
        yield int(ids[leader]), None, sketches[leader].tobytes(), int(differ[near].max(initial=0))
        rest = rest[~near]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key of each text's words for every row; labels and sketch once per different text of a batch."""
    forest = Forest()
    for batch in batches:
        ids, keys, first = batch.column(0).to_pylist(), [], {}
        minima = []
        for text in batch.column(1).to_pylist():
            words = " ".join((text or "").lower().split())
            keys.append(key := xxhash.xxh3_128_digest(words.encode()))
            if key not in first:
                first[key] = len(minima)
                minima.append(forest.minima(ngrams(words)))
        if not ids:
            continue
        stacked = np.stack(minima)
        labels, sketches = forest.labels(stacked), forest.sketches(stacked)
        places = [first[k] for k in keys]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array([labels[p].tolist() for p in places], pa.list_(pa.int64())),
                pa.array([sketches[p].tobytes() for p in places], pa.binary()),
            ],
            names=["doc_id", "key", "labels", "sketch"],
        )
    _WORD_HASHES.clear()  # the worker lives on for other tasks


def _read_sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between texts below one trie node, and leaders of large nodes, from rows sorted by tree, label and salt."""
    most = _most_differences(TREES * prefix_length())
    held: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def edges(nodes: np.ndarray, ids: np.ndarray, sketches: np.ndarray) -> pa.RecordBatch:
        cuts = np.r_[0, np.flatnonzero((nodes[1:] != nodes[:-1]).any(1)) + 1, len(nodes)]
        found: list[tuple] = []
        for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            tree, label, _, salts = nodes[start].tolist()
            if salts > 1:
                found += [(*row, tree, label) for row in _gathered(ids[start:stop], sketches[start:stop], most)]
            elif stop - start > 1:
                alone = np.zeros(stop - start, np.int64)
                found += [(a, b, None, None, None, None) for a, b in _node_edges(ids[start:stop], sketches[start:stop], alone, most)]
        columns = list(zip(*found, strict=True)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = ["a", "b", "sketch", "radius", "tree", "label"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    for batch in batches:
        if not batch.num_rows:
            continue
        nodes = np.stack([batch.column(i).to_numpy() for i in range(4)], 1)
        rows = (nodes, batch.column(4).to_numpy(), _read_sketches(batch.column(5)))
        if held:
            rows = tuple(np.concatenate(pair) for pair in zip(held, rows, strict=True))
        last = int(np.flatnonzero((rows[0] != rows[0][-1]).any(1))[-1]) + 1 if (rows[0][0] != rows[0][-1]).any() else 0
        held = tuple(r[last:] for r in rows)  # the last node may go on in the next batch
        if last:
            yield edges(*(r[:last] for r in rows))
    if held:
        yield edges(*held)


def _leaders_met(table: pa.Table) -> pa.Table:
    """Edges between the leaders of a pair of blocks that may have close texts between them."""
    most = _most_differences(TREES * prefix_length())
    found = _node_edges(table["a"].to_numpy(), _read_sketches(table["sketch"]), table["radius"].to_numpy(), most)
    columns = list(zip(*found, strict=True)) or [(), ()]
    return pa.table({k: pa.array(c, pa.int64()) for k, c in zip("ab", columns, strict=True)})


def dealt_nodes(texts: DataFrame) -> DataFrame:
    """Tree, label, salt, salts, doc_id and sketch for every label of a text; salts deal a node in blocks of about BLOCK."""
    nodes = texts.select(F.posexplode("labels").alias("tree", "label"), "doc_id", "sketch")
    large = nodes.groupBy("tree", "label").agg(F.ceil(F.count("*") / BLOCK).alias("salts")).where(F.col("salts") > 1)
    salted = nodes.join(F.broadcast(large), ["tree", "label"], "left").withColumn("salts", F.coalesce("salts", F.lit(1)))  # few are large
    return salted.select(F.col("tree").cast("long"), "label", F.pmod(F.xxhash64("doc_id"), "salts").alias("salt"), "salts", "doc_id", "sketch")


def candidate_edges(texts: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all texts with a common label and close sketches."""
    nodes = dealt_nodes(texts).repartition("tree", "label", "salt").sortWithinPartitions("tree", "label", "salt")
    met = written(nodes.mapInArrow(_meetings, "a long, b long, sketch binary, radius long, tree long, label long"))
    leaders = met.where(F.col("b").isNull())
    chunks = leaders.groupBy("tree", "label").agg(F.ceil(F.count("*") / BLOCK).alias("chunks"))
    pairs = (
        leaders.join(chunks, ["tree", "label"])
        .withColumn("chunk", F.pmod(F.xxhash64("a"), "chunks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .groupBy("tree", "label", F.least("chunk", "other").alias("row"), F.greatest("chunk", "other").alias("column"))
    )
    return met.where(F.col("b").isNotNull()).select("a", "b").union(pairs.applyInArrow(_leaders_met, "a long, b long"))


def connected(edges: DataFrame) -> DataFrame:
    """The smallest identifier that each end of an edge is connected to: (id, part).

    Labels spread over the edges and jump along the labels found so far, so the number of rounds grows with
    the logarithm of the longest path.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    parts = written(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("part")))
    while True:
        near = both.join(parts, both["b"] == parts["id"]).groupBy(F.col("a").alias("id")).agg(F.min("part").alias("near"))
        spread = parts.join(near, "id").select("id", F.col("part").alias("old"), F.least("part", "near").alias("part"))
        onward = parts.select(F.col("id").alias("part"), F.col("part").alias("onward"))
        parts = written(spread.join(onward, "part").select("id", "old", F.least("part", "onward").alias("part")))
        if parts.where(F.col("part") != F.col("old")).isEmpty():
            return parts.select("id", "part")
        parts = parts.select("id", "part")


def _similar(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Whether each text of `a` is similar to each of `b`, from their different n-grams."""
    grams = np.concatenate([*a, *b])
    owner = np.repeat(np.arange(len(a) + len(b)), [len(g) for g in [*a, *b]])
    _, place, count = np.unique(grams, return_inverse=True, return_counts=True)
    shared = count[place] > 1  # an n-gram of one text alone adds nothing
    place, owner = np.unique(place[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    both = np.zeros((len(a), len(b)), np.float32)
    width = 4_096
    cuts = np.searchsorted(place, np.arange(0, (place[-1] if len(place) else 0) + width + 1, width))
    for k, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        holds = np.zeros((len(a) + len(b), width), np.float32)
        holds[owner[start:stop], place[start:stop] - k * width] = 1
        both += holds[: len(a)] @ holds[len(a) :].T
    sizes = np.add.outer([len(g) for g in a], [len(g) for g in b])
    return both >= SIMILARITY * (sizes - both) - 1e-6 * sizes


def _verified(table: pa.Table) -> pa.Table:
    """Compare the texts of a pair of blocks: the links of each text, and edges that connect linked texts."""
    table = table.sort_by("doc_id")
    row, column = table["row"][0].as_py(), table["column"][0].as_py()
    ids, chunks = table["doc_id"].to_pylist(), np.array(table["chunk"].to_pylist())
    grams = [np.unique(ngrams(t or "")) for t in table["text"].to_pylist()]
    sides = [np.flatnonzero(chunks == c) for c in (row, column)]
    links, parts = np.zeros(len(ids), np.int64), Parts(len(ids))
    for i in range(0, len(sides[0]), BLOCK):
        for j in range(i if row == column else 0, len(sides[1]), BLOCK):
            a, b = sides[0][i : i + BLOCK], sides[1][j : j + BLOCK]
            close = _similar([grams[x] for x in a], [grams[x] for x in b])
            if row == column and i == j:
                close = np.triu(close, 1)
            np.add.at(links, a, close.sum(1))
            np.add.at(links, b, close.sum(0))
            for x, y in zip(*np.nonzero(close), strict=True):
                parts.join(int(a[x]), int(b[y]))
    edges = [(ids[i], ids[first]) for i in range(len(ids)) if (first := parts.find(i)) != i]
    rows = [(i, None, n) for i, n in zip(ids, links.tolist(), strict=True) if n] + [(a, b, 0) for a, b in edges]
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.table({k: pa.array(c, pa.int64()) for k, c in zip(("a", "b", "links"), columns, strict=True)})


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per identifier: doc_id, class_id (smallest identifier of its class), links, copies.

    Two texts are linked if the Jaccard similarity of their five-word sequences is 0.8 or more, ignoring case
    and white space; linked texts share a class. `links` counts the different texts that a text is linked with,
    `copies` the rows with the same words. A null text counts as empty, all texts without words are copies, and a
    text under five words is one sequence. Rows without an identifier are ignored, repeated ones count once.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = rows.where(F.col("doc_id").isNotNull())
    signed = written(rows.mapInArrow(_signed, "doc_id long, key binary, labels array<long>, sketch binary"))
    texts = written(signed.groupBy("key").agg(F.min("doc_id").alias("text_id"), F.count_distinct("doc_id").alias("copies")))
    firsts = signed.join(texts, (signed["key"] == texts["key"]) & (signed["doc_id"] == texts["text_id"]), "left_semi")
    candidates = connected(candidate_edges(firsts))

    sizes = candidates.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks"))
    dealt = (
        candidates.join(sizes, "part")
        .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
        .select(F.col("id").alias("doc_id"), "part", "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
        .select("doc_id", "part", "chunk", F.least("chunk", "other").alias("row"), F.greatest("chunk", "other").alias("column"))
    )
    blocks = rows.dropDuplicates(["doc_id"]) if id_column != "doc_id" else rows
    found = written(
        blocks.join(dealt.hint("merge"), "doc_id")  # the same plan at every size
        .select("doc_id", "text", "chunk", "part", "row", "column")
        .groupBy("part", "row", "column")
        .applyInArrow(_verified, "a long, b long, links long")
    )
    links = found.where(F.col("b").isNull()).groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"))
    classes = connected(found.where(F.col("b").isNotNull())).select(F.col("id").alias("text_id"), "part")
    known = texts.join(links, "text_id", "left").join(classes, "text_id", "left")
    return (
        signed.select("doc_id", "key")
        .distinct()
        .join(known, "key")
        .select("doc_id", F.coalesce("part", "text_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "copies")
    )


def one_per_class(docs: DataFrame) -> DataFrame:
    """`docs`, all columns, with one document of each class, the one with the smallest doc_id. Rows without a doc_id stay."""
    dropped = near_duplicate_classes(docs).where(F.col("doc_id") != F.col("class_id")).select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped_id"], "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of near-duplicates and the number of different texts it is linked with."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
