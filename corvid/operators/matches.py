"""Match records → headers, squads, minutes played and profiles.

A match record holds both teams in ``teams_data`` (a map keyed by the team
id as text) with line-up, bench and substitutions. Each record is complete
on its own, so after de-duplication by ``wy_id`` every output here is a
per-record projection, array function or explode: no further shuffle is
needed except the small grouped sum of minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REGULAR_TIME, EXTRA_TIME = 90, 120
KICKOFF_FORMAT = "yyyy-MM-dd HH:mm:ss Z"


def distinct_matches(matches: DataFrame) -> DataFrame:
    """One record per wy_id; resent records are exact repeats."""
    return matches.dropDuplicates(["wy_id"])


def kickoff(dateutc: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant, whatever the session zone."""
    return F.try_to_timestamp(F.concat(dateutc, F.lit(" +0000")), F.lit(KICKOFF_FORMAT))


def full_time(duration: Column) -> Column:
    """90 for 'Regular', else 120 (extra time or penalties)."""
    return F.when(duration == "Regular", REGULAR_TIME).otherwise(EXTRA_TIME).cast("int")


def text_int(text: Column) -> Column:
    """A number held as text as int; 'null' and other non-numbers give 0."""
    return F.coalesce(text.try_cast("int"), F.lit(0))


def match_headers(matches: DataFrame) -> DataFrame:
    """One header per match: kick-off, duration, full time, venue, gameweek, winner."""
    return distinct_matches(matches).select(
        F.col("wy_id").alias("match_id"),
        kickoff(F.col("dateutc")).alias("kickoff"),
        "duration",
        full_time(F.col("duration")).alias("full_time"),
        F.nullif(F.col("winner"), F.lit(0)).alias("winner"),
        "venue",
        "gameweek",
    )


def _teams(matches: DataFrame) -> DataFrame:
    """(match_id, team_id, ft, kickoff, formation) per team entry of each distinct match."""
    return distinct_matches(matches).select(
        F.col("wy_id").alias("match_id"),
        full_time(F.col("duration")).alias("ft"),
        kickoff(F.col("dateutc")).alias("kickoff"),
        F.explode("teams_data").alias("team_key", "team"),
    ).select(
        "match_id",
        F.col("team_key").try_cast("bigint").alias("team_id"),
        "ft",
        "kickoff",
        F.col("team.formation").alias("formation"),
    )


def match_teams(matches: DataFrame) -> DataFrame:
    """(match_id, team_id, side, score) per team entry of each distinct match."""
    return distinct_matches(matches).select(F.col("wy_id").alias("match_id"), F.explode("teams_data").alias("key", "team")).select(
        "match_id", F.col("key").try_cast("bigint").alias("team_id"), F.col("team.side").alias("side"), F.col("team.score").alias("score")
    )


def match_squads(matches: DataFrame) -> DataFrame:
    """One row per line-up (started) and bench listing, with goals and card minutes as ints."""
    teams = _teams(matches)
    listed = F.concat(
        F.transform(F.coalesce(F.col("formation.lineup"), F.array()), lambda m: F.struct(m.alias("m"), F.lit(True).alias("started"))),
        F.transform(F.coalesce(F.col("formation.bench"), F.array()), lambda m: F.struct(m.alias("m"), F.lit(False).alias("started"))),
    )
    return teams.select("match_id", "team_id", "kickoff", F.explode(listed).alias("x")).select(
        "match_id",
        "team_id",
        F.col("x.m.player_id").alias("player_id"),
        F.col("x.started").alias("started"),
        text_int(F.col("x.m.goals")).alias("goals"),
        text_int(F.col("x.m.own_goals")).alias("own_goals"),
        text_int(F.col("x.m.yellow_cards")).alias("yellow_card_minute"),
        text_int(F.col("x.m.red_cards")).alias("red_card_minute"),
        "kickoff",
    )


def _minute_rows(matches: DataFrame) -> DataFrame:
    """Signed minute contributions per listing and substitution.

    Columns: match_id, team_id, player_id, ft, in_lineup, listed_bench,
    substituted, minutes (ft - m on, -(ft - m) off, 0 otherwise).
    """
    teams = _teams(matches)

    def member(m: Column, lineup: bool) -> Column:
        return F.struct(
            m["player_id"].alias("player_id"),
            F.lit(int(lineup)).alias("in_lineup"),
            F.lit(int(not lineup)).alias("listed_bench"),
            F.lit(0).alias("substituted"),
            F.lit(0).cast("bigint").alias("minutes"),
        )

    def sub(s: Column, coming_on: bool) -> Column:
        remaining = F.col("ft").cast("bigint") - s["minute"]
        return F.struct(
            (s["player_in"] if coming_on else s["player_out"]).alias("player_id"),
            F.lit(0).alias("in_lineup"),
            F.lit(0).alias("listed_bench"),
            F.lit(1).alias("substituted"),
            (remaining if coming_on else -remaining).alias("minutes"),
        )

    subs = F.coalesce(F.col("formation.substitutions"), F.array())
    rows = F.concat(
        F.transform(F.coalesce(F.col("formation.lineup"), F.array()), lambda m: member(m, True)),
        F.transform(F.coalesce(F.col("formation.bench"), F.array()), lambda m: member(m, False)),
        F.transform(subs, lambda s: sub(s, True)),
        F.transform(subs, lambda s: sub(s, False)),
    )
    return (
        teams.select("match_id", "team_id", "ft", F.inline(rows))
        .filter(F.col("player_id").isNotNull())
    )


def _minutes_by_player(matches: DataFrame) -> DataFrame:
    return _minute_rows(matches).groupBy("match_id", "team_id", "player_id").agg(
        F.max("ft").alias("ft"),
        F.max("in_lineup").alias("in_lineup"),
        F.max("listed_bench").alias("listed_bench"),
        F.max("substituted").alias("substituted"),
        F.sum("minutes").alias("sub_minutes"),
    )


def minutes_played(matches: DataFrame) -> DataFrame:
    """Minutes per bench member and substituted player, as first defined.

    minutes = ft for a line-up member, else 0; plus ft - m for coming on at
    m; minus ft - m for going off at m. Starters never substituted get no
    row, and coming on after full time gives a negative value.
    """
    m = _minutes_by_player(matches)
    minutes = F.col("in_lineup") * F.col("ft") + F.col("sub_minutes")
    return m.filter((F.col("listed_bench") == 1) | (F.col("substituted") == 1)).select(
        "match_id", "team_id", "player_id", minutes.cast("int").alias("minutes")
    )


def minutes_played_corrected(matches: DataFrame) -> DataFrame:
    """Minutes for every squad member and substituted player, clamped to [0, ft].

    Unsubstituted starters get the full time (120 with extra time).
    """
    m = _minutes_by_player(matches)
    raw = F.col("in_lineup") * F.col("ft") + F.col("sub_minutes")
    clamped = F.least(F.greatest(raw, F.lit(0)), F.col("ft"))
    return m.select("match_id", "team_id", "player_id", clamped.cast("int").alias("minutes"))


def match_profiles(matches: DataFrame) -> DataFrame:
    """Header plus sorted booked players and (player, team, count) scorer lists."""
    distinct = distinct_matches(matches)
    members = F.flatten(
        F.transform(
            F.map_entries("teams_data"),
            lambda e: F.transform(
                F.concat(
                    F.coalesce(e["value"]["formation"]["lineup"], F.array()),
                    F.coalesce(e["value"]["formation"]["bench"], F.array()),
                ),
                lambda m: F.struct(
                    m["player_id"].alias("player_id"),
                    e["key"].try_cast("bigint").alias("team_id"),
                    m["yellow_cards"].alias("yellow"),
                    m["red_cards"].alias("red"),
                    text_int(m["goals"]).alias("goals"),
                    text_int(m["own_goals"]).alias("own_goals"),
                ),
            ),
        )
    )

    def booked(field: str) -> Column:
        return F.array_sort(F.transform(F.filter("_m", lambda m: m[field] != "0"), lambda m: m["player_id"]))

    def scorers(field: str) -> Column:
        picked = F.filter("_m", lambda m: m[field] > 0)
        return F.array_sort(
            F.transform(
                picked,
                lambda m: F.struct(
                    m["player_id"].alias("player_id"), m["team_id"].alias("team_id"), m[field].alias("count")
                ),
            )
        )

    return distinct.withColumn("_m", members).select(
        F.col("wy_id").alias("match_id"),
        kickoff(F.col("dateutc")).alias("kickoff"),
        "duration",
        F.nullif(F.col("winner"), F.lit(0)).alias("winner"),
        "venue",
        "gameweek",
        booked("yellow").alias("yellow_cards"),
        booked("red").alias("red_cards"),
        scorers("goals").alias("goals"),
        scorers("own_goals").alias("own_goals"),
    )


def league_table(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Standings per team and gameweek over the played matches up to that gameweek.

    A null score counts 0, and a match won on penalties is a win. A team
    missing from ``teams`` is named by its id.
    """
    played = distinct_matches(matches.filter(F.col("status") == "Played"))
    entries = played.select("winner", "gameweek", "teams_data", F.explode("teams_data").alias("key", "entry"))
    all_goals = F.aggregate(
        F.map_values("teams_data"), F.lit(0).cast("bigint"), lambda total, t: total + F.coalesce(t["score"], F.lit(0).cast("bigint"))
    )
    goals = F.coalesce(F.col("entry.score"), F.lit(0).cast("bigint"))
    rows = entries.select(
        F.col("key").try_cast("bigint").alias("team_id"), "gameweek", "winner", goals.alias("own"), (all_goals - goals).alias("other")
    )
    weeks = rows.groupBy("team_id", "gameweek").agg(
        F.count("*").alias("played"),
        F.count_if(F.col("winner") == F.col("team_id")).alias("won"),
        F.count_if(F.col("winner") == 0).alias("drawn"),
        F.sum("own").alias("goals_for"),
        F.sum("other").alias("goals_against"),
    )
    so_far = Window.partitionBy("team_id").orderBy("gameweek").rowsBetween(Window.unboundedPreceding, 0)
    sums = {name: F.sum(name).over(so_far) for name in ("played", "won", "drawn", "goals_for", "goals_against")}
    named = weeks.withColumns(sums).join(teams.select("team_id", F.col("name").alias("team")), "team_id", "left")
    return named.select(
        "team_id",
        "gameweek",
        F.coalesce("team", F.col("team_id").cast("string")).alias("team"),
        "played",
        "won",
        "drawn",
        (F.col("played") - F.col("won") - F.col("drawn")).alias("lost"),
        "goals_for",
        "goals_against",
        (3 * F.col("won") + F.col("drawn")).alias("points"),
    )
