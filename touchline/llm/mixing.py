"""Interleaving sources so that their shares of the text follow target weights everywhere in the corpus.

The text of each source is cut into blocks of equal length. If all sources were read at once, each at a speed
given by its weight, source s would have given min(w * v, n) of its n blocks at a common time v, and all sources
together would fill so many places. Block j is read between the times j / w and (j + 1) / w: it may not start
before the place that the first falls into and is due by the end of the place of the second. As in
proportionate-fair scheduling, the block with the earliest deadline of those released takes the next place. At
every place each source is then less than one block from its target, however long the corpus is.

No document is dropped or repeated: when a source runs out, a new phase begins in which the others share its
part by their weights. Places are computed in whole numbers, so nothing drifts.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import read_table, written

BLOCK_CHARS = 65_536
BUCKET_CHARS = 4_000_000  # text of one source that is laid out in one task
ROWS_AT_ONCE = 10_000


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int, int]]:
    """Source, block and phase for each place in turn, for sources with so many blocks each.

    Only one block of each source is held at a time.
    """
    names = sorted(blocks)
    exact = [Fraction(weights[s]) for s in names]
    unit = math.lcm(*(w.denominator for w in exact))
    speeds = [int(w * unit) for w in exact]
    ends = sorted((Fraction(blocks[s], w), w, blocks[s]) for s, w in zip(names, speeds, strict=True))
    times = [e[0] for e in ends]
    running = [sum(speeds) - x for x in accumulate((e[1] for e in ends), initial=0)]  # speed after so many sources ended
    ended = list(accumulate((e[2] for e in ends), initial=0))  # and the blocks of these

    def filled(block: int, speed: int) -> tuple[int, int]:
        """Places filled when a source of this speed comes to a block, rounded down and up."""
        k = bisect_right(times, Fraction(block, speed))
        whole, rest = divmod(block * running[k], speed)
        return ended[k] + whole, ended[k] + whole + (rest > 0)

    changes = sorted({filled(n, w)[1] for _, w, n in ends})
    waiting = [(0, i, 0) for i in range(len(names))]  # release, source, block
    ready: list[tuple[int, int, int, int]] = []  # deadline, source, block, release of the next block
    phase = 0
    for place in range(ended[-1]):
        while waiting and waiting[0][0] <= place:
            _, i, block = heapq.heappop(waiting)
            release, deadline = filled(block + 1, speeds[i])
            heapq.heappush(ready, (deadline, i, block, release))
        while changes[phase] <= place:
            phase += 1
        _, i, block, release = heapq.heappop(ready)
        yield names[i], block, phase
        if block + 1 < blocks[names[i]]:
            heapq.heappush(waiting, (release, i, block + 1))


def _scheduled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place of every block, from rows of source, blocks and weight."""
    rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
    places = enumerate(schedule({s: n for s, n, _ in rows}, {s: w for s, _, w in rows}) if rows else ())
    while part := list(islice(places, ROWS_AT_ONCE)):
        columns = zip(*((source, block, place, phase) for place, (source, block, phase) in part), strict=True)
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int32())
        names = ["_source", "_block", "_place", "_phase"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _weighted(totals: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """`totals` with a column `_weight`."""
    if weights is None:
        return totals.withColumn("_weight", F.sqrt("_total"))
    usable = [(s, float(w)) for s, w in weights.items() if 0 < w < math.inf]
    found = totals.join(totals.sparkSession.createDataFrame(usable, "_source string, _weight double"), "_source", "left")
    if missing := sorted(r[0] for r in found.where("_weight is null").select("_source").limit(20).collect()):
        raise ValueError(f"sources without a target weight: {missing}")
    return found


def _source(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, source_column: str = "source") -> DataFrame:
    """`docs`, every row and column, with `mix_place` (block position), `mix_offset` (within its source) and `mix_phase`.

    Reading by (mix_place, mix_offset) gives the mix; `in_order` writes it so. `weights` names every source
    and its target share of the text; by default a source weighs as the square root of its length, which lifts
    small sources. A null source is the source "". Documents of a source are shuffled by their hash; a text
    longer than a block fills the places of several. Rows with equal contents stay side by side.
    """
    docs = docs.drop("mix_place", "mix_offset", "mix_phase")
    own = {name: f"column_{i}" for i, name in enumerate(docs.columns)}  # so that no column of `docs` clashes with those below
    sized = docs.toDF(*own.values()).withColumns({
        "_source": _source(own[source_column]),
        "_size": F.greatest(F.length(F.coalesce(own["text"], F.lit(""))), F.lit(1)).cast("long"),
        "_order": F.xxhash64(own["doc_id"], own["text"]),
    })
    totals = written(sized.groupBy("_source").agg(F.sum("_size").alias("_total")))  # a row per source
    weighted = _weighted(totals, weights).select("_source", F.ceil(F.col("_total") / BLOCK_CHARS).alias("_blocks"), "_weight")
    # One task deals the places, from a row per source and with a row per block; the texts stay where they are.
    places = written(weighted.coalesce(1).mapInArrow(_scheduled, "_source string, _block long, _place long, _phase int"))

    # Length of the text before each document: within its bucket by a window, before its bucket from bucket totals.
    buckets = (totals.agg(F.sum("_total")).first()[0] or 0) // BUCKET_CHARS + 1
    sized = sized.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sized.groupBy("_source", "_bucket")
        .agg(F.sum("_size").alias("_sum"))
        .select("_source", "_bucket", "_sum", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    )
    first, last = F.floor(F.col("_before") / BLOCK_CHARS), F.floor((F.col("_before") + F.col("_sum") - 1) / BLOCK_CHARS)
    turns = (  # the places of the blocks that a bucket reaches into, in their order
        offsets.select("_source", "_bucket", "_before", F.explode(F.sequence(first, last)).alias("_block"))
        .join(places, ["_source", "_block"])
        .groupBy("_source", "_bucket", "_before")
        .agg(F.sort_array(F.collect_list(F.struct("_block", "_place", "_phase"))).alias("_turns"))
    )
    within = Window.partitionBy("_source", "_bucket").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_within", F.coalesce(F.sum("_size").over(within), F.lit(0))).join(turns, ["_source", "_bucket"])
    block = F.floor(F.col("mix_offset") / BLOCK_CHARS)
    return (
        placed.withColumn("mix_offset", F.col("_before") + F.col("_within"))
        .withColumn("_turn", F.get("_turns", (block - F.col("_turns")[0]["_block"]).cast("int")))
        .withColumns({"mix_place": F.col("_turn._place"), "mix_phase": F.col("_turn._phase")})
        .select(*[F.col(c).alias(name) for name, c in own.items()], "mix_place", "mix_offset", "mix_phase")
    )


def in_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """`docs`, with its own columns, sorted into the mix: files and the rows in them follow the schedule."""
    return mixed(docs, weights).repartitionByRange("mix_place", "mix_offset").sortWithinPartitions("mix_place", "mix_offset").select(docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix whose sources weigh as the square roots of their lengths."""
    return mixed(read_table(spark, folder, "documents")).select("doc_id", "source", "mix_place", "mix_offset", "mix_phase")
