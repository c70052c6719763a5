"""Validation and flattening of landed feed records.

Each landed row holds one JSON record of one fetched payload (a batch). A strict load refuses a
whole batch when any of its records breaks the rules in the field lists below, so every check
yields reason codes rather than an exception: the refused batches go to quarantine and the rest
are applied. Rows landed twice are identical in (batch_id, pos); outputs keyed by (batch_id,
pos) drop the copies, while upserts need no de-duplication because copies cannot change a
min/max by fetch order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.json import Field, json_type, node, reasons, text_of, value, violation

META = ["competition", "season", "batch_id", "fetched_at", "landed_at", "pos"]

# Match record paths, output columns and the limits of the raw match table.
MATCH_FIELDS = (
    Field("id", "match_id", "int", "bigint", nullable=False),
    Field("matchday", "matchday", "int", "int", required=False),
    Field("status", "status", "str", limit=20),
    Field("utcDate", "utc_date", "utc"),
    Field("homeTeam.id", "home_team_id", "int", "bigint"),
    Field("homeTeam.name", "home_team_name", "str", limit=100),
    Field("awayTeam.id", "away_team_id", "int", "bigint"),
    Field("awayTeam.name", "away_team_name", "str", limit=100),
    Field("score.fullTime.home", "home_score", "int", "int"),
    Field("score.fullTime.away", "away_score", "int", "int"),
    Field("score.winner", "winner", "str", limit=20),
)

# Scorer record paths; absent counts read as 0, explicit nulls stay NULL.
SCORER_FIELDS = (
    Field("player.id", "player_id", "int", "bigint", nullable=False),
    Field("player.name", "player_name", "str", limit=100),
    Field("player.nationality", "nationality", "str", required=False, limit=50),
    Field("team.id", "team_id", "int", "bigint"),
    Field("team.name", "team_name", "str", limit=100),
    Field("goals", "goals", "int", "int", required=False, absent_is_zero=True),
    Field("assists", "assists", "int", "int", required=False, absent_is_zero=True),
    Field("penalties", "penalties", "int", "int", required=False, absent_is_zero=True),
)

# Team record paths; every key but id and name is optional.
TEAM_FIELDS = (
    Field("id", "team_id", "int", "bigint", nullable=False),
    Field("name", "team_name", "str", limit=100),
    Field("shortName", "short_name", "str", required=False, limit=50),
    Field("tla", "tla", "str", required=False, limit=5),
    Field("crest", "crest_url", "str", required=False, limit=255),
    Field("address", "address", "str", required=False, limit=255),
    Field("website", "website", "str", required=False, limit=255),
    Field("founded", "founded", "int", "int", required=False),
    Field("venue", "venue", "str", required=False, limit=100),
)

# Entry keys a standings table entry must carry, in output order.
STANDING_ENTRY_KEYS = (
    ("position", "position"),
    ("playedGames", "played"),
    ("won", "won"),
    ("draw", "draw"),
    ("lost", "lost"),
    ("goalsFor", "goals_for"),
    ("goalsAgainst", "goals_against"),
    ("goalDifference", "goal_difference"),
    ("points", "points"),
)

SCORER_POSITIONS_COUNTED = 50


def checked_records(feed: DataFrame, fields: Sequence[Field], with_record: bool = False) -> DataFrame:
    """Every landed row with its sorted reason codes and typed field values.

    The record is parsed once; malformed JSON reads as an empty record, so each required path
    reports as absent. Its text is left out unless ``with_record`` asks for it.
    """
    kept = [*META, "record"] if with_record else META
    parsed = feed.select(*kept, F.try_parse_json("record").alias("_v"))
    nodes = parsed.select(*kept, *[node(F.col("_v"), f.path).alias(f"_n{i}") for i, f in enumerate(fields)])
    # Each field's JSON type, text (text fields only) and typed value are computed once here,
    # in projections (where Spark shares repeated subexpressions), and only read by the checks.
    parts = []
    for i, f in enumerate(fields):
        n = F.col(f"_n{i}")
        parts += [n, json_type(n).alias(f"_j{i}")]
        parts.append(text_of(n).alias(f"_s{i}") if f.kind != "int" else F.lit(None).cast("string").alias(f"_s{i}"))
    parts_df = nodes.select(*kept, *parts)

    def typed_value(i: int, f: Field):
        if f.kind == "str":
            return F.col(f"_s{i}")
        return value(f, F.col(f"_n{i}"), F.col(f"_s{i}"))

    typed = parts_df.select(
        *kept,
        *[c for i in range(len(fields)) for c in (f"_n{i}", f"_j{i}", f"_s{i}")],
        *[typed_value(i, f).alias(f"_t{i}") for i, f in enumerate(fields)],
    )
    codes = typed.select(
        *kept,
        *[
            violation(f, F.col(f"_n{i}"), F.col(f"_j{i}"), F.col(f"_s{i}"), F.col(f"_t{i}")).alias(f"_c{i}")
            for i, f in enumerate(fields)
        ],
        *[f"_t{i}" for i in range(len(fields))],
    )
    checks = F.struct(
        reasons([F.col(f"_c{i}") for i in range(len(fields))]).alias("reasons"),
        *[F.col(f"_t{i}").alias(f.column) for i, f in enumerate(fields)],
    )
    # Emitted through a one-element generator: a later filter on the reasons cannot be pushed
    # below it, where it would inline the parse into the filter and parse each record again
    # for every path it tests. The checks stay in projections, which run as compiled code.
    return codes.select(*kept, F.inline(F.array(checks)))


def counted_scorers(feed: DataFrame, limit: int = SCORER_POSITIONS_COUNTED) -> DataFrame:
    """Scorer rows that count: the first ``limit`` records of each payload."""
    return feed.filter(F.col("pos") < limit)


def record_violations(checked: DataFrame) -> DataFrame:
    """One row per refused record (batch_id, pos) with its reasons."""
    return (
        checked.filter(F.size("reasons") > 0)
        .select("batch_id", "pos", "competition", "season", "reasons")
        .dropDuplicates(["batch_id", "pos"])
    )


def valid_records(checked: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Typed rows of the records that pass, one per (batch_id, pos)."""
    return (
        checked.filter(F.size("reasons") == 0)
        .select("batch_id", "pos", "competition", "season", *[f.column for f in fields])
        .dropDuplicates(["batch_id", "pos"])
    )


def rejected_batches(checked: DataFrame) -> DataFrame:
    """Batches holding at least one refused record, with all their reasons.

    Aggregated per batch (partial aggregation first), so the result has one row per refused
    batch and stays small next to the feed.
    """
    return (
        checked.filter(F.size("reasons") > 0)
        .groupBy("batch_id")
        .agg(
            F.min("competition").alias("competition"),
            F.min("season").alias("season"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"),
            F.count_distinct("pos").alias("invalid_records"),
        )
    )


def accepted_records(checked: DataFrame, fields: Sequence[Field], rejected: DataFrame) -> DataFrame:
    """Valid records of batches that were not refused, with their fetch-order columns.

    Copies are kept: the upsert is insensitive to them, which saves a shuffle.
    """
    return (
        checked.filter(F.size("reasons") == 0)
        .join(rejected.select("batch_id"), "batch_id", "left_anti")
        .select(*META, *[f.column for f in fields])
    )


# ---------------------------------------------------------------------------------------------
# Matchday of a fetch


def _integer_matchday(v: Column) -> Column:
    n = node(v, "matchday")
    md = F.try_variant_get(n, "$", "int")
    return F.when((F.schema_of_variant(n) == F.lit("BIGINT")) & (md != 0), md)


def current_matchday(match_feed: DataFrame) -> DataFrame:
    """Per landed match batch, the largest non-zero integer matchday over all its records.

    NULL when no record has one. Records are not otherwise validated, and copies do not
    matter to a maximum.
    """
    per_record = match_feed.select(
        "batch_id", "competition", "season", _integer_matchday(F.try_parse_json("record")).alias("md")
    )
    return per_record.groupBy("batch_id").agg(
        F.min("competition").alias("competition"),
        F.min("season").alias("season"),
        F.max("md").alias("current_matchday"),
    )


def matchdays_from_checked(checked_matches: DataFrame) -> DataFrame:
    """``current_matchday`` from already checked match records, sparing a second parse.

    A matchday counts when present, an integer (no 'type:matchday' reason) and not 0; the
    record's other reasons do not matter.
    """
    md = F.when(
        ~F.array_contains("reasons", "type:matchday") & (F.col("matchday") != 0), F.col("matchday")
    )
    return checked_matches.groupBy("batch_id").agg(
        F.min("competition").alias("competition"),
        F.min("season").alias("season"),
        F.max(md).alias("current_matchday"),
    )


# ---------------------------------------------------------------------------------------------
# Standings


def _first_total_blocks(standings_feed: DataFrame) -> DataFrame:
    """Per batch, the first block by pos whose type is TOTAL (a batch without one is absent)."""
    blocks = standings_feed.filter(F.col("record").isNotNull()).select(
        "batch_id",
        "pos",
        "fetched_at",
        "landed_at",
        "record",
        (F.try_variant_get(F.try_parse_json("record"), "$.type", "string") == F.lit("TOTAL")).alias("is_total"),
    )
    first = (
        blocks.filter(F.col("is_total"))
        .groupBy("batch_id")
        .agg(F.min_by(F.struct("pos", "fetched_at", "landed_at", "record"), "pos").alias("b"))
    )
    return first.select("batch_id", "b.*")


def _total_entries(first_total: DataFrame) -> DataFrame:
    """Entries of each first TOTAL table, one row per entry; an empty table gives a NULL entry."""
    exploded = first_total.select(
        "batch_id",
        "pos",
        "fetched_at",
        "landed_at",
        F.posexplode_outer(
            F.try_variant_get(F.try_parse_json("record"), "$.table", "array<variant>")
        ).alias("entry", "e"),
    )
    e = F.col("e")
    team_id = node(e, "team.id")
    team_name = node(e, "team.name")
    lacks = [node(e, key).isNull() for key, _ in STANDING_ENTRY_KEYS] + [team_id.isNull(), team_name.isNull()]
    bad = F.lit(False)
    for cond in lacks:
        bad = bad | cond
    name_text = F.try_variant_get(team_name, "$", "string")
    bad = bad | F.is_variant_null(team_id) | (F.coalesce(F.char_length(name_text), F.lit(0)) > 100)
    return exploded.select(
        "batch_id",
        "pos",
        "fetched_at",
        "landed_at",
        "entry",
        F.when(F.col("entry").isNotNull(), bad).alias("bad_entry"),
        F.try_variant_get(team_id, "$", "bigint").alias("team_id"),
        name_text.alias("team_name"),
        *[F.try_variant_get(node(e, key), "$", "int").alias(col) for key, col in STANDING_ENTRY_KEYS],
    )


def standings_batches(
    standings_feed: DataFrame, match_feed: DataFrame | None = None, matchdays: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Per standings batch its reasons for refusal (empty when accepted), and the TOTAL entries.

    The matchday comes from ``matchdays`` (batch_id, current_matchday) when given, else from
    ``match_feed``. Returns ``(batches, entries)``: batches has batch_id, competition, season,
    matchday and reasons; entries has one row per entry of each batch's first TOTAL table.
    """
    info = standings_feed.groupBy("batch_id").agg(
        F.min("competition").alias("competition"), F.min("season").alias("season")
    )
    entries = _total_entries(_first_total_blocks(standings_feed))
    per_batch = entries.groupBy("batch_id").agg(
        F.count("entry").alias("n_entries"), F.max("bad_entry").alias("any_bad")
    )
    if matchdays is None:
        matchdays = current_matchday(match_feed)
    matchdays = matchdays.select("batch_id", F.col("current_matchday").alias("matchday"))
    batches = info.join(per_batch, "batch_id", "left").join(matchdays, "batch_id", "left")
    batches = batches.select(
        "batch_id",
        "competition",
        "season",
        "matchday",
        reasons(
            [
                F.when(F.col("n_entries").isNull(), F.lit("no_total")),
                F.when(F.col("n_entries") == 0, F.lit("empty_total")),
                F.when(F.col("matchday").isNull(), F.lit("no_matchday")),
                F.when(F.col("any_bad"), F.lit("bad_entry")),
            ]
        ).alias("reasons"),
    )
    return batches, entries.filter(F.col("entry").isNotNull())


STANDING_COLUMNS = ["team_id", "team_name"] + [c for _, c in STANDING_ENTRY_KEYS]


def standings_violations(batches: DataFrame) -> DataFrame:
    return batches.filter(F.size("reasons") > 0).select("batch_id", "competition", "season", "reasons")


def accepted_standings(batches: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries of accepted batches, stamped with the batch's matchday, with fetch-order columns."""
    ok = batches.filter(F.size("reasons") == 0).select("batch_id", "competition", "season", "matchday")
    return entries.join(ok, "batch_id", "inner").select(
        "batch_id", "entry", "competition", "season", "fetched_at", "landed_at", "pos", "matchday",
        *STANDING_COLUMNS,
    )


# ---------------------------------------------------------------------------------------------
# Landing log


def ingest_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Records and batches landed per entity, competition and season.

    A record is a row with a non-null record, copies counted once; batches counts distinct
    batch_id. Counted per batch first, so only one row per batch reaches the final grouping.
    """
    out = None
    for entity, feed in feeds.items():
        per_batch = feed.groupBy("competition", "season", "batch_id").agg(
            F.count_distinct(F.when(F.col("record").isNotNull(), F.col("pos"))).alias("records")
        )
        counts = per_batch.groupBy("competition", "season").agg(
            F.count(F.lit(1)).alias("batches"), F.sum("records").cast("bigint").alias("records")
        )
        counts = counts.select(F.lit(entity).alias("entity"), "competition", "season", "batches", "records")
        out = counts if out is None else out.unionByName(counts)
    return out
