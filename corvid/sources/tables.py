"""Declared schemas of the input tables and a reader for a folder of them.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with a declared schema skips footer inference and fixes the types
every operator relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEMBER = "struct<player_id: bigint, own_goals: string, red_cards: string, goals: string, yellow_cards: string>"
SUBSTITUTION = "struct<player_in: bigint, player_out: bigint, minute: bigint>"
FORMATION = f"struct<bench: array<{MEMBER}>, lineup: array<{MEMBER}>, substitutions: array<{SUBSTITUTION}>>"
TEAM_DATA = (
    "struct<team_id: bigint, side: string, score: bigint, score_ht: bigint, score_et: bigint, "
    f"score_p: bigint, coach_id: bigint, has_formation: bigint, formation: {FORMATION}>"
)

SCHEMAS = {
    "match_events": (
        "id bigint, match_id bigint, team_id bigint, player_id bigint, event_code int, "
        "event_name string, sub_event_code int, sub_event_name string, match_period string, "
        "event_sec double, positions array<struct<y: int, x: int>>, tags array<struct<id: int>>, "
        "received_at timestamp"
    ),
    "matches": (
        "wy_id bigint, label string, date string, dateutc string, status string, duration string, "
        f"winner bigint, venue string, gameweek bigint, teams_data map<string, {TEAM_DATA}>"
    ),
    "feed_lines": "offset bigint, arrived_at timestamp, line string",
    "players": (
        "player_id bigint, name string, birth_area string, birth_date date, foot string, role string, "
        "height int, passport_area string, weight int, current_team_id bigint"
    ),
    "teams": "team_id bigint, name string, city string, area string",
    "request_docs": "request_id bigint, submitted_at timestamp, body string",
    "sketch_lines": "line_no bigint, line string",
    "shapes": "key_id string, word string, countrycode string",
    "shape_stats": "key_id string, word string, timestamp string, recognized string, total_strokes string",
    "link_lines": "line_no bigint, line string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
