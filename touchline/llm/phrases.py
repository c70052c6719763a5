"""Frequent phrases whose words go together, found on a weighted de Bruijn graph of word sequences.

Nodes are sequences one word shorter than the longest phrase, and an edge leads from the first words of a longest
sequence to its last ones, weighted by how often the sequence occurs. Only these longest sequences are counted in the
texts. Every shorter count follows from them: a sequence occurs as often as edges leave it, plus as often as a piece
of text ends with it, where no edge can follow. So counts flow from each length to the next shorter one, and what
occurs too rarely for any phrase goes no further than into the sums. Counts travel in compressed blocks.

A node with a single edge, where no piece ends, lies on a path without branches. It is merged with that edge: its count
stays known, but since it never occurs without the next word, it is no phrase of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import read_table, written
from touchline.llm.words import chunks, split

GAPS, ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
LONGEST = 3
LEAST = 10  # occurrences of a phrase
COVERED = 50  # percent of its occurrences that a longer phrase may explain
UNKNOWN = "und"  # language of texts without one
BUCKET_BYTES = 4 << 20  # of text that is counted at once, and whose counts are summed together
ROWS_AT_ONCE = 2_000_000  # counts that a task holds before it sums them up
BLOCKS = "bucket int, rows binary"
_FACTORS = np.random.default_rng(12).integers(0, 1 << 63, 4_096, np.uint64) * np.uint64(2) + np.uint64(1)


def _sequences(words: pa.Array, piece: np.ndarray, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different sequences of `longest` words with their lengths and counts; near the end of a piece they are shorter."""
    coded = words.dictionary_encode()
    ids, count = coded.indices.to_numpy().astype(np.int64) + 1, len(words)
    keys = np.zeros(count, np.int64)
    reaches = np.ones(count, np.int64)
    for step in range(longest):
        following = np.zeros(count, np.int64)  # 0: the piece is over
        stop = max(0, count - step)
        same = piece[:stop] == piece[step:]
        following[:stop][same] = ids[step:][same]
        if step:
            reaches += following > 0
            keys = np.unique(keys, return_inverse=True)[1] * (len(coded.dictionary) + 1)
        keys += following
    _, firsts, counts = np.unique(keys, return_index=True, return_counts=True)
    columns = []
    for step in range(longest):
        at = pa.array(firsts + step, pa.int64(), mask=reaches[firsts] <= step)
        columns.append(words.take(at))
    return pc.binary_join_element_wise(*columns, " ", null_handling="skip"), reaches[firsts], counts


def _buckets(phrases: pa.StringArray, buckets: int) -> np.ndarray:
    """A bucket for each phrase, from a hash of its bytes; the same phrase has the same one everywhere."""
    found = [np.zeros(0, np.int64)]
    for start in range(0, len(phrases), 50_000):  # keeps the arrays per byte small
        part = phrases.slice(start, 50_000)
        _, offsets, data = part.buffers()
        ends = np.frombuffer(offsets, np.int32)[part.offset : part.offset + len(part) + 1]
        raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        place = (np.arange(len(raw), dtype=np.int32) - np.repeat(ends[:-1], np.diff(ends))) % len(_FACTORS)
        sums = np.r_[np.uint64(0), np.cumsum((raw + np.uint64(1)) * _FACTORS[place], dtype=np.uint64)]
        found.append(((sums[ends[1:]] - sums[ends[:-1]]) >> np.uint64(33)).astype(np.int64) % buckets)
    return np.concatenate(found)


def _dealt(rows: pa.Table, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows in compressed blocks, one for each bucket."""
    bucket = _buckets(pa.concat_arrays(rows["phrase"].chunks), buckets)
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows.take(order), bucket[order]
    cuts = np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(bucket)]
    blocks = []
    for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(rows.slice(start, stop - start).combine_chunks())
        blocks.append(sink.getvalue().to_pybytes())
    if blocks:
        yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]], pa.int32()), pa.array(blocks, pa.binary())], names=["bucket", "rows"])


def counted_sequences(docs: DataFrame, buckets: int, longest: int = LONGEST) -> DataFrame:
    """Edges and ends of pieces, not yet summed over tasks, in blocks: bucket, rows. `docs` has lang and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 1, BUCKET_BYTES):
                found = split(part.column(1), GAPS, ENDS)
                if not len(found.words):
                    continue
                langs = part.column(0).dictionary_encode()
                lang, tables = langs.indices.to_numpy()[found.text], []
                for code, name in enumerate(langs.dictionary):
                    own = np.flatnonzero(lang == code)
                    if len(own):
                        phrases, lengths, counts = _sequences(found.words.take(pa.array(own)), found.piece[own], longest)
                        tables.append(_rows(pa.repeat(name, len(phrases)), phrases, lengths, counts, np.full(len(phrases), 2), False))
                yield from _dealt(pa.concat_tables(tables), buckets)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    return texts.mapInArrow(run, BLOCKS)


def _rows(lang: pa.Array, phrase: pa.Array, length: np.ndarray, n: np.ndarray, ways: np.ndarray, counted: bool) -> pa.Table:
    """Counts of phrases on their way to shorter ones, or counted for good.

    `ways` counts the edges that leave a node; the end of a piece counts as two, since its node has no next word.
    """
    kinds = {"lang": pa.string(), "phrase": pa.string(), "length": pa.int32(), "n": pa.int64(), "ways": pa.int64(), "counted": pa.bool_()}
    return pa.table([lang, phrase, length, n, ways, np.full(len(phrase), counted)], names=list(kinds)).cast(pa.schema(kinds))


def _summed(tables: list[pa.Table]) -> pa.Table:
    rows = pa.TableGroupBy(pa.concat_tables(tables), ["lang", "phrase", "length", "counted"], use_threads=False)
    rows = rows.aggregate([("n", "sum"), ("ways", "sum")])
    return rows.rename_columns({"n_sum": "n", "ways_sum": "ways"}).select(tables[0].column_names)


def _flowing(rows: pa.Table, length: int, least: int) -> pa.Table:
    """Summed counts, of which those of `length` words stay if they are frequent and flow on to their beginnings."""
    edge = pc.and_(pc.invert(rows["counted"]), pc.equal(rows["length"], length))
    edges = rows.filter(edge)
    frequent = edges.filter(pc.greater_equal(edges["n"], least))
    if length > 1:
        starts = pc.binary_join(pc.list_slice(pc.split_pattern(edges["phrase"], " "), 0, length - 1), " ")
    else:
        starts = pa.repeat("", len(edges))
    nodes = pa.table({"lang": edges["lang"], "phrase": starts, "n": edges["n"]})
    nodes = pa.TableGroupBy(nodes, ["lang", "phrase"], use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
    return pa.concat_tables(
        [
            rows.filter(pc.invert(edge)),
            _rows(*frequent.columns[:5], True),
            _rows(nodes["lang"], nodes["phrase"], np.full(len(nodes), length - 1), nodes["n_sum"], nodes["count_all"], False),
        ]
    )


def _flown(flow: DataFrame, buckets: int, length: int, least: int) -> DataFrame:
    """Sum the counts of all phrases and let those of `length` words flow on; the last step returns plain rows."""

    def done(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        rows = _flowing(_summed(held), length, least)
        return _dealt(rows, buckets) if length > 1 else iter(rows.combine_chunks().to_batches())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = [], None
        for batch in batches:
            for bucket, block in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if held and bucket != now:
                    yield from done(held)
                    held = []
                now = bucket
                held.append(pa.ipc.open_stream(block.as_buffer()).read_all())
                if len(held) > 1 and sum(map(len, held)) > ROWS_AT_ONCE:
                    held = [_summed(held)]
        if held:
            yield from done(held)

    dealt = flow.repartition(buckets, "bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(run, BLOCKS if length > 1 else "lang string, phrase string, length int, n bigint, ways bigint, counted boolean")


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """All phrases of up to `longest` words with at least `least` occurrences: lang, phrase, length, n, merged.

    `merged` marks a phrase that the same word always follows. The empty phrase counts all words of a language.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    flow = counted_sequences(docs, buckets, longest)
    for length in range(longest, 0, -1):
        flow = _flown(flow, buckets, length, least)
    merged = F.max(F.col("counted") & (F.col("ways") == 1)).alias("merged")
    return flow.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"), merged)


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, covered: int = COVERED) -> DataFrame:
    """Phrases of 2 to `longest` words by language, with how much more often than by chance their parts meet.

    Words are what stands between spaces and tabs, in lower case as far as A-Z goes; punctuation and line ends separate
    pieces, and no phrase goes beyond a piece. `a` counts the phrase, `l` and `r` the two parts of its weakest cut, `n` all
    words of the language, and `score` is 1,000,000 a * a / (l * r), rounded down. A phrase is left out if a longer one
    with `least` occurrences holds it and explains `covered` percent of its occurrences. A null text counts as empty and a
    null language as `und`; repeated rows count each time. `docs` needs the columns lang and text, others are not read.
    """
    counts = written(phrase_counts(docs, longest, least))
    longer = counts.where(F.col("length") > 2)
    inner = F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))
    covers = longer.select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    phrases = (
        counts.where((F.col("length") > 1) & ~F.col("merged"))
        .join(covers, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True)))
        .select("lang", "phrase", F.col("n").alias("a"), "length", F.explode(F.expr("sequence(1, length - 1)")).alias("cut"))
        .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - length)"))
    )
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    wide = "cast({} as decimal(18, 0))"  # products go beyond 64 bits
    score = F.expr(f"1000000 * ({wide.format('a')} * {wide.format('a')}) div ({wide.format('l')} * {wide.format('r')})")
    weakest = (
        phrases.join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    )
    words = counts.where(F.col("length") == 0).select("lang", F.col("n"))
    return weakest.join(words, "lang").select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def top_collocations(docs: DataFrame, most: int = 2_000) -> DataFrame:
    """The `most` strongest collocations of each language with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(docs).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of all documents, by language."""
    return top_collocations(read_table(spark, folder, "documents"))
