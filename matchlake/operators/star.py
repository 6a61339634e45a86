"""Star-schema builders: nested raw families to ten dimensions and two facts.

Each function takes raw DataFrames read with the declared schemas of
:mod:`matchlake.schemas` and returns one flat table. Dimensions keep one row per
natural key; when a key has several candidate rows, the row whose remaining
columns are smallest (in the listed order, NULL first) wins, so the result
never depends on file order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import (
    first_non_null,
    match_id_from_file_name,
    position_group,
    strict_date,
)
from matchlake.functions.frames import keep_smallest

# ---------------------------------------------------------------- competitions


def dim_competition(competitions: DataFrame) -> DataFrame:
    """One row per competition id with its descriptive attributes."""
    flat = competitions.select(
        "competition_id",
        "competition_name",
        F.col("country_name").alias("country"),
        "competition_gender",
        "competition_youth",
        "competition_international",
    )
    return keep_smallest(
        flat,
        ["competition_id"],
        [
            "competition_name",
            "country",
            "competition_gender",
            "competition_youth",
            "competition_international",
        ],
    )


def dim_season(competitions: DataFrame) -> DataFrame:
    """One row per season id with its name and one competition.

    Season ids are shared by every competition of that season, so the grain
    keeps a single (the smallest) competition id per season.
    """
    flat = competitions.select("season_id", "season_name", "competition_id")
    return keep_smallest(flat, ["season_id"], ["season_name", "competition_id"])


# --------------------------------------------------------------------- matches


def _both_sides(matches: DataFrame, home: Column, away: Column) -> DataFrame:
    """One row per side of each match in a single pass over the input."""
    return matches.select(F.inline(F.array(home, away)))


def dim_manager(matches: DataFrame) -> DataFrame:
    """One row per manager named on either side of any match (NULL id is one row)."""
    empty = F.array().cast("array<struct<id:bigint,name:string,nickname:string,dob:string,"
                           "country:struct<id:bigint,name:string>>>")
    managers = F.concat(
        F.coalesce(F.col("home_team.managers"), empty),
        F.coalesce(F.col("away_team.managers"), empty),
    )
    flat = matches.select(F.explode(managers).alias("m")).select(
        F.col("m.id").alias("manager_id"),
        F.col("m.name").alias("manager_name"),
        F.col("m.nickname").alias("manager_nickname"),
        strict_date(F.col("m.dob")).alias("manager_dob"),
        F.col("m.country.name").alias("manager_country"),
    )
    return keep_smallest(
        flat, ["manager_id"], ["manager_name", "manager_nickname", "manager_dob", "manager_country"]
    )


def dim_referee(matches: DataFrame) -> DataFrame:
    """One row per referee id seen in match records; empty (with columns) if none."""
    flat = matches.where(F.col("referee.id").isNotNull()).select(
        F.col("referee.id").alias("referee_id"),
        F.col("referee.name").alias("referee_name"),
        F.col("referee.country.name").alias("country"),
    )
    return keep_smallest(flat, ["referee_id"], ["referee_name", "country"])


def dim_stadium(matches: DataFrame) -> DataFrame:
    """One row per stadium id seen in match records; ``city`` is not provided (NULL)."""
    flat = matches.where(F.col("stadium.id").isNotNull()).select(
        F.col("stadium.id").alias("stadium_id"),
        F.col("stadium.name").alias("stadium_name"),
        F.col("stadium.country.name").alias("country"),
    )
    best = keep_smallest(flat, ["stadium_id"], ["stadium_name", "country"])
    return best.withColumn("city", F.lit(None).cast("string"))


def dim_team(matches: DataFrame) -> DataFrame:
    """One row per team appearing as home or away side; ``type`` is always 'Club'."""

    def side(prefix: str) -> Column:
        s = f"{prefix}_team"
        return F.struct(
            F.col(f"{s}.{s}_id").alias("team_id"),
            F.col(f"{s}.{s}_name").alias("team_name"),
            F.col(f"{s}.country.name").alias("country"),
            F.col(f"{s}.{s}_gender").alias("team_gender"),
        )

    flat = _both_sides(matches, side("home"), side("away"))
    best = keep_smallest(flat, ["team_id"], ["team_name", "country", "team_gender"])
    return best.withColumn("type", F.lit("Club"))


DIM_MATCH_COLUMNS = [
    "competition_id",
    "season_id",
    "match_date",
    "kick_off",
    "home_team_id",
    "away_team_id",
    "home_manager_id",
    "away_manager_id",
    "stadium_id",
    "referee_id",
    "home_score",
    "away_score",
    "competition_stage",
]


def dim_match(matches: DataFrame) -> DataFrame:
    """One row per match with teams, first-listed managers, venue, referee and score."""
    flat = matches.select(
        "match_id",
        F.col("competition.competition_id").alias("competition_id"),
        F.col("season.season_id").alias("season_id"),
        strict_date(F.col("match_date")).alias("match_date"),
        "kick_off",
        F.col("home_team.home_team_id").alias("home_team_id"),
        F.col("away_team.away_team_id").alias("away_team_id"),
        F.get(F.col("home_team.managers"), 0)["id"].alias("home_manager_id"),
        F.get(F.col("away_team.managers"), 0)["id"].alias("away_manager_id"),
        F.col("stadium.id").alias("stadium_id"),
        F.col("referee.id").alias("referee_id"),
        "home_score",
        "away_score",
        F.col("competition_stage.name").alias("competition_stage"),
    )
    return keep_smallest(flat, ["match_id"], DIM_MATCH_COLUMNS)


# --------------------------------------------------------------------- lineups


def fact_lineups(lineups: DataFrame) -> DataFrame:
    """One row per player listed on each lineup sheet, with shirt number and first position.

    ``is_starter`` only says that a first position exists, so a substitute
    who came on counts too; unused substitutes have no position and are false.
    """
    rows = lineups.select(
        match_id_from_file_name(F.col("file_name")).alias("match_id"),
        "team_id",
        F.explode("lineup").alias("p"),
    )
    first = F.get(F.col("p.positions"), 0)
    return rows.select(
        "match_id",
        "team_id",
        F.col("p.player_id").alias("player_id"),
        F.col("p.jersey_number").alias("shirt_number"),
        first["position_id"].alias("position_id"),
        first["position"].alias("position_name"),
        first["position_id"].isNotNull().alias("is_starter"),
    )


def dim_player(lineups: DataFrame) -> DataFrame:
    """One row per player listed on any lineup sheet.

    Birth date, role, footedness, height and weight are not in the lineups and
    are kept as typed NULL placeholders.
    """
    flat = lineups.select(F.explode("lineup").alias("p")).select(
        F.col("p.player_id").alias("player_id"),
        F.col("p.player_name").alias("player_name"),
        F.col("p.player_nickname").alias("nickname"),
        F.col("p.country.name").alias("country"),
    )
    best = keep_smallest(flat, ["player_id"], ["player_name", "nickname", "country"])
    return best.select(
        "*",
        F.lit(None).cast("string").alias("birth_date"),
        F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("string").alias("footedness"),
        F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("int").alias("weight"),
    )


def dim_position(fact_lineups_df: DataFrame) -> DataFrame:
    """One row per position used as a first listed position, with its role group."""
    used = fact_lineups_df.where(F.col("position_id").isNotNull())
    best = keep_smallest(used, ["position_id"], ["position_name"])
    return best.withColumn("position_group", position_group(F.col("position_id")))


# ---------------------------------------------------------------------- events

# Structs whose type (or outcome) refines an event's type, in priority order.
SUBTYPE_SOURCES = [
    "pass.type",
    "shot.type",
    "duel.type",
    "foul_committed.type",
    "goalkeeper.type",
    "dribble.outcome",
    "interception.outcome",
]


def subtype_id() -> Column:
    """First non-NULL subtype id of an event, in :data:`SUBTYPE_SOURCES` order."""
    return first_non_null(*[F.col(f"{s}.id") for s in SUBTYPE_SOURCES])


def subtype_name() -> Column:
    """First non-NULL subtype name of an event, in :data:`SUBTYPE_SOURCES` order."""
    return first_non_null(*[F.col(f"{s}.name") for s in SUBTYPE_SOURCES])


def event_type_pairs(events: DataFrame) -> DataFrame:
    """Distinct (type, subtype) ids and spellings seen in raw events."""
    return events.select(
        F.col("type.id").alias("source_type_id"),
        F.col("type.name").alias("event_type_name"),
        subtype_id().alias("source_subtype_id"),
        subtype_name().alias("event_subtype_name"),
    ).distinct()


def event_type_pairs_of_flat(flat: DataFrame) -> DataFrame:
    """Distinct type pairs of flattened rows that kept their type names."""
    return flat.select(
        "source_type_id", "event_type_name", "source_subtype_id", "event_subtype_name"
    ).distinct()


def dim_event_type_from_pairs(pairs: DataFrame) -> DataFrame:
    """Number distinct type pairs into the event-type dimension.

    One row per id pair (a NULL subtype is its own value) with the smallest
    spellings; ``event_type_sk`` counts from 0 in id order, NULL subtype
    first, so the key is the same on every run over the same input. The
    numbering runs over the type vocabulary (a few hundred pairs at most),
    never over events.
    """
    best = keep_smallest(
        pairs, ["source_type_id", "source_subtype_id"], ["event_type_name", "event_subtype_name"]
    )
    order = Window.orderBy(
        F.col("source_type_id").asc_nulls_first(), F.col("source_subtype_id").asc_nulls_first()
    )
    return best.select(
        "source_type_id",
        "event_type_name",
        "source_subtype_id",
        "event_subtype_name",
        F.lit("Action").alias("event_category"),
        (F.row_number().over(order) - 1).cast("bigint").alias("event_type_sk"),
    )


def dim_event_type(events: DataFrame) -> DataFrame:
    """One row per event type and subtype pair, with a stable surrogate key."""
    return dim_event_type_from_pairs(event_type_pairs(events))


def _point(arr: Column, i: int) -> Column:
    return F.get(arr, i)


def flatten_events(events: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Flatten raw events to one wide row each, keeping type ids as join keys.

    ``extra`` columns are appended to the same single projection.

    The end location comes from the pass if the pass struct is present, else
    the carry, else the shot (a present struct with no end location gives NULL
    rather than falling through). ``foul_type`` is the committed foul's type
    name, 'Foul Won' for a won foul, else NULL.
    """
    end_loc = (
        F.when(F.col("pass").isNotNull(), F.col("pass.end_location"))
        .when(F.col("carry").isNotNull(), F.col("carry.end_location"))
        .otherwise(F.col("shot.end_location"))
    )
    foul_type = F.when(F.col("foul_committed").isNotNull(), F.col("foul_committed.type.name")).when(
        F.col("foul_won").isNotNull(), F.lit("Foul Won")
    )
    return events.select(
        F.col("id").alias("event_id"),
        match_id_from_file_name(F.col("file_name")).alias("match_id"),
        F.col("team.id").alias("team_id"),
        F.col("player.id").alias("player_id"),
        F.col("possession").alias("possession_id"),
        F.col("possession_team.id").alias("possession_team_id"),
        "period",
        "minute",
        "second",
        "timestamp",
        F.col("play_pattern.id").alias("play_pattern_id"),
        "duration",
        F.col("type.id").alias("source_type_id"),
        subtype_id().alias("source_subtype_id"),
        _point(F.col("location"), 0).alias("location_x"),
        _point(F.col("location"), 1).alias("location_y"),
        _point(end_loc, 0).alias("end_location_x"),
        _point(end_loc, 1).alias("end_location_y"),
        F.col("pass.length").alias("pass_length"),
        F.col("pass.angle").alias("pass_angle"),
        F.col("pass.height.name").alias("pass_height"),
        F.col("pass.outcome.name").alias("pass_outcome"),
        F.col("pass.recipient.id").alias("pass_recipient_id"),
        _point(F.col("carry.end_location"), 0).alias("carry_end_x"),
        _point(F.col("carry.end_location"), 1).alias("carry_end_y"),
        F.col("shot.xg").alias("shot_xg"),
        F.col("shot.outcome.name").alias("shot_outcome"),
        F.col("shot.technique.name").alias("shot_technique"),
        F.col("shot.body_part.name").alias("shot_body_part"),
        _point(F.col("shot.end_location"), 0).alias("shot_end_location_x"),
        _point(F.col("shot.end_location"), 1).alias("shot_end_location_y"),
        F.col("dribble.outcome.name").alias("dribble_outcome"),
        foul_type.alias("foul_type"),
        F.col("block.deflection").alias("block_deflection"),
        F.col("clearance.body_part.name").alias("clearance_body_part"),
        F.col("interception.outcome.name").alias("interception_outcome"),
        "under_pressure",
        "counterpress",
        "off_camera",
        F.col("related_events").alias("related_event_ids"),
        *(extra or []),
    )


FACT_EVENTS_COLUMNS = [
    "event_id", "match_id", "team_id", "player_id", "possession_id", "possession_team_id",
    "period", "minute", "second", "timestamp", "play_pattern_id", "duration", "event_type_sk",
    "location_x", "location_y", "end_location_x", "end_location_y",
    "pass_length", "pass_angle", "pass_height", "pass_outcome", "pass_recipient_id",
    "carry_end_x", "carry_end_y",
    "shot_xg", "shot_outcome", "shot_technique", "shot_body_part",
    "shot_end_location_x", "shot_end_location_y",
    "dribble_outcome", "foul_type", "block_deflection", "clearance_body_part",
    "interception_outcome", "under_pressure", "counterpress", "off_camera", "related_event_ids",
]


def attach_event_type(flat: DataFrame, event_types: DataFrame) -> DataFrame:
    """Left-join flattened events to the type dimension on type id and null-safe subtype id.

    The dimension is one row per vocabulary pair. Callers pass it as a stored
    table, so Spark knows its size and broadcasts it while it is small. No
    event is dropped: an unknown pair keeps a NULL key.
    """
    types = (
        event_types.select(
            F.col("source_type_id").alias("_t"),
            F.col("source_subtype_id").alias("_s"),
            "event_type_sk",
        )
    )
    cond = (flat["source_type_id"] == types["_t"]) & flat["source_subtype_id"].eqNullSafe(types["_s"])
    return flat.join(types, cond, "left")


def fact_events(events: DataFrame, event_types: DataFrame | None = None) -> DataFrame:
    """Flatten every raw event into one wide typed row linked to its event type.

    One row per raw row, repeats kept; 39 columns.
    """
    if event_types is None:
        event_types = dim_event_type(events)
    joined = attach_event_type(flatten_events(events), event_types)
    return joined.select(*FACT_EVENTS_COLUMNS)
