"""Keep raw tables current by reading landed feeds as a stream.

The stream reads landed feed files in landing order, in micro-batches of any size, and survives
stops and restarts through its checkpoint. Its result always equals the batch ingest over the
table as it stood before the stream began plus every row landed since, whatever the cut into
micro-batches, the landing order (rows apply in fetch order), replays (a replayed micro-batch
only adds copies, which cannot change a fold) or restarts. ``ingested_at`` comes from the data,
never the wall clock.

Matches, scorers and teams are refused per record, so each micro-batch is checked once and its
typed rows are appended to a history of checked rows in the warehouse. Only the keys the
micro-batch touches (its own keys, and all keys of the batches it refuses, so that a replay after a
crash between the two table writes repeats the whole effect) are
refolded from that history; every other row of the table is carried over. Refusal only grows,
so the quarantine is the union of what each micro-batch refuses, one row per batch.

A standings batch is judged on all its blocks and on the matchdays of its fetch's match rows,
either of which may land later, so its verdict can change. The standings stream keeps the
landed standings rows (partitioned by competition and season) and one matchday maximum per
match batch, and refolds only the competitions and seasons a micro-batch touches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import feeds
from touchline.plans import ingest
from touchline.schemas import FEED_SCHEMA, RAW_SCHEMAS
from touchline.sources.landing import read_raw
from touchline.sources.warehouse import Warehouse

# Per entity: the raw table and the feeds its stream reads.
ENTITIES = {
    "matches": ("raw_matches", ("match_feed",)),
    "standings": ("raw_standings", ("standings_feed", "match_feed")),
    "scorers": ("raw_scorers", ("scorer_feed",)),
    "teams": ("raw_teams", ("team_feed",)),
}

# Per record-checked entity: field rules, table key, fold, and which landed rows count.
RECORD_RULES = {
    "matches": (feeds.MATCH_FIELDS, ["match_id"], ingest.fold_matches, lambda rows: rows),
    "scorers": (feeds.SCORER_FIELDS, ["competition", "season", "player_id"], ingest.fold_scorers, feeds.counted_scorers),
    "teams": (feeds.TEAM_FIELDS, ["team_id"], ingest.fold_teams, lambda rows: rows),
}


def feed_stream(spark: SparkSession, landing_folder: str, feed: str, max_files: int | None = None) -> DataFrame:
    """A landed feed as a stream: the folder ``<feed>.parquet``, partitioned or not, if there is one,
    else all files named ``<feed>*.parquet``.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{landing_folder}/{feed}.parquet")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    whole = files.exists(folder) and files.getFileStatus(folder).isDirectory()
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{landing_folder}/{feed}{'' if whole else '*'}.parquet"
    return reader.parquet(path).select(*FEED_SCHEMA.fieldNames(), F.lit(feed).alias("feed"))


def _quarantine_name(table: str) -> str:
    return f"quarantine_{table.removeprefix('raw_')}"


def apply_checked_records(warehouse: Warehouse, entity: str, rows: DataFrame, epoch_id: int) -> DataFrame:
    """Fold one micro-batch of landed rows into the entity's raw table; returns the table."""
    spark = warehouse.spark
    table, (feed,) = ENTITIES[entity]
    fields, key, fold, counted = RECORD_RULES[entity]
    history_path = f"{warehouse.root}/_checked/{feed}"
    checked = feeds.checked_records(counted(rows), fields).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
    checked.write.mode("append").partitionBy("epoch").parquet(history_path)
    # Read with the written schema, so a history holding no rows yet still reads as empty.
    history = spark.read.schema(checked.schema).parquet(history_path)
    arrived = history.filter(F.col("epoch") == epoch_id).drop("epoch")
    history = history.drop("epoch")

    quarantine_name = _quarantine_name(table)
    before = warehouse.table(quarantine_name)
    refused_now = feeds.rejected_batches(arrived).select(*ingest.QUARANTINE_COLUMNS)
    # ``before`` reads an immutable version folder, so it still shows the earlier quarantine
    # after the new version is written.
    if before is None:
        refused = warehouse.replace(quarantine_name, refused_now)
    else:
        merged = before.select(*ingest.QUARANTINE_COLUMNS).unionByName(refused_now)
        merged = merged.groupBy("batch_id").agg(
            F.min("competition").alias("competition"),
            F.min("season").alias("season"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"),
        )
        refused = warehouse.replace(quarantine_name, merged)

    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    touched = (
        arrived.select(*key)
        .unionByName(history.join(refused_now, "batch_id", "left_semi").select(*key))
        .filter(has_key)
        .distinct()
    )
    base = warehouse.table(f"base_{table}")
    current = warehouse.table(table)
    if current is None:  # before the first refold the table is its base
        current = base
    recomputed, _ = fold(
        base.join(touched, key, "left_semi"), history.join(touched, key, "left_semi"), refused.select("batch_id")
    )
    columns = RAW_SCHEMAS[table].fieldNames()
    carried = current.join(touched, key, "left_anti").select(*columns)
    return warehouse.replace(table, carried.unionByName(recomputed.select(*columns)))


def apply_standings(warehouse: Warehouse, rows: DataFrame, epoch_id: int) -> DataFrame:
    """Fold one micro-batch of standings and match rows into ``raw_standings``.

    Standings rows are kept partitioned by competition and season, and each match batch's
    matchday maximum is kept as one small row. Only the competitions and seasons this
    micro-batch touches are refolded (every standings key includes them, and a standings
    batch's verdict depends only on its own blocks and its own fetch's matchdays); their
    landed rows are found by partition pruning. Other rows are carried over.
    """
    spark = warehouse.spark
    standings_rows = rows.filter(F.col("feed") == "standings_feed").drop("feed")
    match_rows = rows.filter(F.col("feed") == "match_feed").drop("feed")
    landed_path = f"{warehouse.root}/_landed/standings_feed"
    matchday_path = f"{warehouse.root}/_matchdays"
    standings_rows.write.mode("append").partitionBy("competition", "season").parquet(landed_path)
    feeds.current_matchday(match_rows).withColumn("epoch", F.lit(epoch_id)).write.mode("append").parquet(matchday_path)

    scope = ["competition", "season"]
    touched = standings_rows.select(*scope).unionByName(match_rows.select(*scope)).distinct()
    if touched.isEmpty():
        current = warehouse.table("raw_standings")
        return current if current is not None else warehouse.table("base_raw_standings")

    try:
        # The declared schema also fixes the partition columns' types (a numeric-looking
        # competition code stays text).
        landed = spark.read.schema(FEED_SCHEMA).parquet(landed_path)
        landed = landed.join(touched, scope, "left_semi").select(*FEED_SCHEMA.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        landed = spark.createDataFrame([], FEED_SCHEMA)
    matchdays = (
        spark.read.parquet(matchday_path)
        .join(landed.select("batch_id").distinct(), "batch_id", "left_semi")
        .groupBy("batch_id")
        .agg(F.max("current_matchday").alias("current_matchday"))
    )
    base = warehouse.table("base_raw_standings").join(touched, scope, "left_semi")
    refolded, rejected = ingest.fold_standings(base, landed, None, matchdays)

    columns = RAW_SCHEMAS["raw_standings"].fieldNames()
    current = warehouse.table("raw_standings")
    if current is None:  # before the first refold the table is its base
        current = warehouse.table("base_raw_standings")
    current = current.join(touched, scope, "left_anti").select(*columns)
    quarantine = warehouse.table("quarantine_standings")
    kept = [] if quarantine is None else [quarantine.join(touched, scope, "left_anti").select(*ingest.QUARANTINE_COLUMNS)]
    merged_quarantine = rejected.select(*ingest.QUARANTINE_COLUMNS)
    for q in kept:
        merged_quarantine = q.unionByName(merged_quarantine)
    warehouse.replace("quarantine_standings", merged_quarantine)
    return warehouse.replace("raw_standings", current.unionByName(refolded.select(*columns)))


def start(
    spark: SparkSession,
    warehouse: Warehouse,
    landing_folder: str,
    entity: str,
    checkpoint: str,
    seed: DataFrame | None = None,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the stream for ``entity``; returns the StreamingQuery.

    The first start records the raw table as it stands (``seed``, else the warehouse's own table,
    else empty) as the base of every refold; later starts reuse it. Batch ingests into the same
    table must come before the first start: the stream does not see later ones.
    """
    table, feed_names = ENTITIES[entity]
    schema = RAW_SCHEMAS[table]
    stored = seed if seed is not None else warehouse.table(table)
    initial = stored.select(*schema.fieldNames()) if stored is not None else spark.createDataFrame([], schema)
    warehouse.create_if_absent(f"base_{table}", initial)

    stream = None
    for f in feed_names:
        s = feed_stream(spark, landing_folder, f, max_files)
        stream = s if stream is None else stream.unionByName(s)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        if entity == "standings":
            apply_standings(warehouse, batch, epoch_id)
        else:
            apply_checked_records(warehouse, entity, batch.drop("feed"), epoch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(
    spark: SparkSession,
    warehouse: Warehouse,
    landing_folder: str,
    entity: str,
    checkpoint: str,
    seed_folder: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Process everything landed so far, stop, and return the raw table as written."""
    table, _ = ENTITIES[entity]
    seed = read_raw(spark, seed_folder, table) if seed_folder else None
    query = start(spark, warehouse, landing_folder, entity, checkpoint, seed=seed, max_files=max_files)
    query.awaitTermination()
    current = warehouse.table(table)
    if current is None:  # nothing landed yet: the table is its base
        current = warehouse.replace(table, warehouse.table(f"base_{table}"))
    return current
