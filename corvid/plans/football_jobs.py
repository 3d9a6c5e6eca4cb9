"""Football jobs over a folder holding ``match_events``, ``matches``, ``players`` and ``teams``.

The metrics job writes per-match metrics, rating changes, final ratings and
chemistry below the shared folder; the clustering job reads those written
tables back, so each stage starts from a short lineage and a rerun
overwrites its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import age_model as AM
from corvid.operators import backtest as B
from corvid.operators import careers as C
from corvid.operators import chemistry as CH
from corvid.operators import events as E
from corvid.operators import matches as M
from corvid.operators import metrics as MT
from corvid.operators import ratings as R
from corvid.session import job_dir
from corvid.sources.sinks import write_table
from corvid.sources import fs
from corvid.sources.tables import read_table, table_path


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_events")


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matches")


# ---------------------------------------------------------------- events and matches


def event_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen counters per distinct match event."""
    return E.event_counters(_events(spark, tables_dir))


def player_match_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter sums per match, player and team."""
    return E.player_match_totals(E.event_counters(_events(spark, tables_dir)))


def team_match_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter sums per match and team, for match reports."""
    return E.team_match_totals(E.event_counters(_events(spark, tables_dir)))


def match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match with a record: header plus both teams' event totals side by side.

    Teams are ordered by team id (``team_a`` < ``team_b``); a team without
    events gets null totals. Names come from ``teams`` when known.
    """
    headers = M.match_headers(_matches(spark, tables_dir))
    sides = M.match_teams(_matches(spark, tables_dir))
    totals = E.team_match_totals(E.event_counters(_events(spark, tables_dir)))
    names = read_table(spark, tables_dir, "teams").select("team_id", F.col("name").alias("team_name"))
    return E.side_by_side(headers, sides, totals, names)


def match_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header per match."""
    return M.match_headers(_matches(spark, tables_dir))


def match_squads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per squad listing, with goals and card minutes."""
    return M.match_squads(_matches(spark, tables_dir))


def league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings of every team after each gameweek."""
    return M.league_table(_matches(spark, tables_dir), read_table(spark, tables_dir, "teams"))


def minutes_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of bench members and substituted players."""
    return M.minutes_played(_matches(spark, tables_dir))


def minutes_played_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of every squad member, clamped to the match length."""
    return M.minutes_played_corrected(_matches(spark, tables_dir))


def match_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header, booked players and scorers per match."""
    return M.match_profiles(_matches(spark, tables_dir))


# ---------------------------------------------------------------- metrics and ratings


def metrics_frame(spark: SparkSession, tables_dir: str, variant: str = "as_written") -> DataFrame:
    """Per-match metrics with fouls and own goals kept for career totals."""
    totals = E.player_match_totals(E.event_counters(_events(spark, tables_dir)))
    mins = M.minutes_played(_matches(spark, tables_dir)) if variant == "as_written" else M.minutes_played_corrected(_matches(spark, tables_dir))
    return MT.player_match_metrics(MT.with_minutes(totals, mins), variant)


def player_match_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratios, contribution and performance per match and player, as first defined."""
    return MT.metrics_output(metrics_frame(spark, tables_dir))


def player_match_metrics_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics with key passes apart, shots over shots and undefined ratios as 0."""
    return MT.metrics_output(metrics_frame(spark, tables_dir, "corrected"))


def match_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating and change per match, each match starting from 0.5."""
    return R.match_ratings(metrics_frame(spark, tables_dir))


def running_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating carried forward from match to match."""
    return R.running_ratings(metrics_frame(spark, tables_dir))


def player_form_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's mean performance over their last five matches, match by match."""
    return R.form_windows(metrics_frame(spark, tables_dir))


def final_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating after each player's last match (per-match ratings)."""
    return R.final_ratings(R.match_ratings(metrics_frame(spark, tables_dir)))


def final_running_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carried-forward rating after each player's last match."""
    return R.final_ratings(R.running_ratings(metrics_frame(spark, tables_dir)))


def match_chemistry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chemistry of every pair of players in a match."""
    return CH.match_chemistry(R.match_ratings(metrics_frame(spark, tables_dir)))


def pair_chemistry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean chemistry per player pair."""
    return CH.pair_chemistry(match_chemistry(spark, tables_dir))


def player_chemistry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean chemistry of each rated player with all partners."""
    ratings = R.match_ratings(metrics_frame(spark, tables_dir))
    return CH.player_chemistry(CH.pair_chemistry(CH.match_chemistry(ratings)), R.final_ratings(ratings))


def career_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, fouls, own goals and mean ratios per player."""
    return C.career_totals(metrics_frame(spark, tables_dir))


def career_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career totals with the final rating."""
    metrics = metrics_frame(spark, tables_dir)
    return C.career_ratings(C.career_totals(metrics), R.final_ratings(R.match_ratings(metrics)))


def player_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven clustering features per player."""
    return C.player_features(career_ratings(spark, tables_dir))


def player_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five k-means clusters of the player features, with each cluster's mean vector."""
    clustered = player_clustering_job(spark, tables_dir).select("player_id", "cluster", "features")
    return C.with_centres(clustered)


def player_clusters_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five k-means clusters by how players play: standardized features without the player id."""
    features = C.standardized_features(career_ratings(spark, tables_dir)).persist()
    clusters = C.cluster_players(features, width=len(C.FEATURES) - 1)
    return clusters.join(features, "player_id").select("player_id", "cluster", "features", "centre")


def _football_inputs(tables_dir: str) -> tuple[str, ...]:
    return (table_path(tables_dir, "match_events"), table_path(tables_dir, "matches"))


METRICS_TABLES = ("metrics", "rating_changes", "final_ratings", "chemistry")


def player_metrics_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write metrics, rating changes, final ratings and chemistry; return the metrics.

    Reruns overwrite. In the default folder, which is tied to the files of
    the input tables, finished tables of an earlier run over the same files
    are read instead of rewritten. Player 0 rows stay in metrics and ratings
    but never enter chemistry pairs.
    """
    out = out_dir or job_dir(spark, "player_metrics", tables_dir, _football_inputs(tables_dir))
    if out_dir is not None or not all(fs.committed(spark, f"{out}/{t}") for t in METRICS_TABLES):
        write_table(metrics_frame(spark, tables_dir), f"{out}/metrics")
        metrics = spark.read.parquet(f"{out}/metrics")
        ratings_path = write_table(R.match_ratings(metrics), f"{out}/rating_changes")
        ratings = spark.read.parquet(ratings_path)
        write_table(R.final_ratings(ratings), f"{out}/final_ratings")
        write_table(CH.match_chemistry(ratings), f"{out}/chemistry")
    return MT.metrics_output(spark.read.parquet(f"{out}/metrics"))


def written_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics table of the metrics job (with fouls and own goals), run first if needed."""
    player_metrics_job(spark, tables_dir)
    return spark.read.parquet(f"{job_dir(spark, 'player_metrics', tables_dir, _football_inputs(tables_dir))}/metrics")


def win_chance_backtest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chance that the prediction would have given each played match beforehand, next to its outcome.

    Writes the table and a summary of how often the favourite won. Reads the
    metrics job's tables.
    """
    out = out_dir or job_dir(spark, "win_chance_backtest", tables_dir, _football_inputs(tables_dir))
    running = R.running_ratings(written_metrics(spark, tables_dir))
    chemistry = spark.read.parquet(f"{job_dir(spark, 'player_metrics', tables_dir, _football_inputs(tables_dir))}/chemistry")
    table = spark.read.parquet(write_table(B.win_chance_backtest(_matches(spark, tables_dir), running, chemistry), f"{out}/chances"))
    write_table(B.favourite_summary(table), f"{out}/summary")
    return table


def clustered_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cold-start-adjusted clusters with features, from the written metrics tables."""
    src = job_dir(spark, "player_metrics", tables_dir, _football_inputs(tables_dir))
    player_metrics_job(spark, tables_dir)
    metrics = spark.read.parquet(f"{src}/metrics")
    finals = spark.read.parquet(f"{src}/final_ratings")
    pairs = CH.pair_chemistry(spark.read.parquet(f"{src}/chemistry"))
    rated = C.career_ratings(C.career_totals(metrics), finals)
    features = C.player_features(rated).persist()
    clusters = C.cluster_players(features)
    cold = C.cold_start(rated, pairs, clusters)
    return cold.join(features, "player_id")


def player_clustering_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the clustered players table.

    In the default folder, tied to the files of the input tables, a finished
    table of an earlier run is read back, so every query built on the
    clusters in a session sees the same assignment.
    """
    out = out_dir or job_dir(spark, "player_clustering", tables_dir, _football_inputs(tables_dir))
    target = f"{out}/clustered_players"
    if out_dir is not None or not fs.committed(spark, target):
        write_table(clustered_players(spark, tables_dir), target)
    return spark.read.parquet(target).select(
        "player_id", "cluster", "matches", "cold_start", "rating", "chemistry", "features"
    )


def cold_start_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, matches, cold-start flag, rating and chemistry per player."""
    return player_clustering_job(spark, tables_dir).drop("features")


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and means of each player cluster."""
    return C.cluster_summary(player_clustering_job(spark, tables_dir))


def player_bios(clustered: DataFrame, players: DataFrame) -> DataFrame:
    """Clustered players joined to their registered bio (inner join on player_id)."""
    return clustered.join(players, "player_id").select(
        "player_id", "cluster", "matches", "rating", "chemistry", "name", "birth_date", "role", "foot", "height", "weight"
    )


def clustered_player_bios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustered players joined to their registered bio."""
    return player_bios(player_clustering_job(spark, tables_dir), read_table(spark, tables_dir, "players"))


def training_rows(clustered: DataFrame, players: DataFrame, as_of: dt.date = AM.DEFAULT_AS_OF) -> DataFrame:
    """(player_id, x, y): squared age at ``as_of`` against the adjusted rating."""
    born = players.filter(F.col("birth_date").isNotNull()).select("player_id", "birth_date")
    return clustered.join(born, "player_id").select(
        "player_id", AM.age_squared(F.col("birth_date"), F.lit(as_of)).alias("x"), F.col("rating").alias("y")
    )


def age_training_rows(spark: SparkSession, tables_dir: str, as_of: dt.date = AM.DEFAULT_AS_OF) -> DataFrame:
    """Training rows of the age model from the clustered players table."""
    return training_rows(player_clustering_job(spark, tables_dir), read_table(spark, tables_dir, "players"), as_of)


def age_rating_model(spark: SparkSession, tables_dir: str, as_of: dt.date = AM.DEFAULT_AS_OF) -> DataFrame:
    """Training rows with the fitted line, rmse and r2."""
    return AM.age_rating_model(age_training_rows(spark, tables_dir, as_of).persist())


def age_model_tuning_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare regularization settings of the age model by held-out error.

    Writes one summary row per setting with its rmse, and returns every
    training row's held-out prediction per setting.
    """
    out = out_dir or job_dir(spark, "age_model_tuning", tables_dir, _football_inputs(tables_dir))
    tried = spark.read.parquet(write_table(AM.held_out_predictions(age_training_rows(spark, tables_dir)), f"{out}/predictions"))
    write_table(tried.select("reg", "l1_share", "rmse").distinct(), f"{out}/summary")
    return tried


def predicted_ratings(spark: SparkSession, tables_dir: str, as_of: dt.date = AM.DEFAULT_AS_OF) -> DataFrame:
    """Predicted rating from age for every registered player with a birth date."""
    slope, intercept = AM.fit_age_model(age_training_rows(spark, tables_dir, as_of))
    return AM.predict_ratings(read_table(spark, tables_dir, "players"), slope, intercept, F.lit(as_of))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)


def _flag_sql(condition: str) -> str:
    return f"CAST(COALESCE({condition}, FALSE) AS INTEGER)"


def _has(tag: int) -> str:
    return f"list_contains(t, {tag})"


_COUNTER_SQL = {
    "accurate_normal_pass": _flag_sql(f"c = 8 AND {_has(1801)}"),
    "normal_pass": f"{_flag_sql(f'c = 8 AND {_has(1801)}')} + {_flag_sql(f'c = 8 AND {_has(1802)}')}",
    "key_pass": _flag_sql(f"c = 8 AND {_has(302)}"),
    "accurate_key_pass": _flag_sql(f"c = 8 AND {_has(302)} AND {_has(1801)}"),
    "duels_won": _flag_sql(f"c = 1 AND {_has(703)}"),
    "neutral_duels": _flag_sql(f"c = 1 AND {_has(702)}"),
    "total_duels": " + ".join(_flag_sql(f"c = 1 AND {_has(t)}") for t in (701, 702, 703)),
    "effective_free_kicks": _flag_sql(f"c = 3 AND {_has(1801)}"),
    "penalties_scored": _flag_sql(f"c = 3 AND s = 35 AND {_has(101)}"),
    "total_free_kicks": f"{_flag_sql(f'c = 3 AND {_has(1801)}')} + {_flag_sql(f'c = 3 AND {_has(1802)}')}",
    "on_target_goal": _flag_sql(f"c = 10 AND {_has(1801)} AND {_has(101)}"),
    "on_target_no_goal": _flag_sql(f"c = 10 AND {_has(1801)} AND NOT {_has(101)}"),
    "total_shots": _flag_sql(f"c = 10 AND ({_has(1801)} OR {_has(1802)})"),
    "fouls": _flag_sql("c = 2"),
    "own_goals": _flag_sql(_has(102)),
    "goals": _flag_sql(_has(101)),
}

EVENT_COUNTERS_SQL = (
    "WITH e AS (SELECT id, any_value(match_id) AS match_id, any_value(player_id) AS player_id, "
    "any_value(team_id) AS team_id, any_value(event_code) AS c, any_value(sub_event_code) AS s, "
    "any_value(list_transform(tags, lambda x: x.id)) AS t FROM match_events GROUP BY id)\n"
    "SELECT id, match_id, player_id, team_id, "
    + ", ".join(f"{sql} AS {name}" for name, sql in _COUNTER_SQL.items())
    + " FROM e"
)

PLAYER_MATCH_TOTALS_SQL = (
    f"WITH c AS ({EVENT_COUNTERS_SQL})\nSELECT match_id, player_id, team_id, COUNT(*) AS n_events, "
    + ", ".join(f"SUM({name}) AS {name}" for name in E.COUNTERS)
    + " FROM c GROUP BY match_id, player_id, team_id"
)

TEAM_MATCH_TOTALS_SQL = f"""
WITH c AS ({EVENT_COUNTERS_SQL})
SELECT match_id, team_id, COUNT(*) AS n_events, SUM(normal_pass) AS passes, SUM(accurate_normal_pass) AS accurate_passes,
  SUM(total_duels) AS total_duels, SUM(duels_won) AS duels_won, SUM(total_shots) AS total_shots,
  SUM(on_target_goal) AS on_target_goal, SUM(fouls) AS fouls, SUM(goals) AS goals, SUM(own_goals) AS own_goals
FROM c GROUP BY match_id, team_id
"""

_MATCH_TEAMS_SQL = """
m AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY wy_id) = 1),
te AS (SELECT wy_id AS match_id, CASE WHEN duration = 'Regular' THEN 90 ELSE 120 END AS ft,
         CAST(strptime(dateutc, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS kickoff, unnest(map_entries(teams_data)) AS e FROM m),
t AS (SELECT match_id, TRY_CAST(e.key AS BIGINT) AS team_id, ft, kickoff, e.value.formation AS f FROM te)
"""

MATCH_HEADERS_SQL = """
WITH m AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY wy_id) = 1)
SELECT wy_id AS match_id, CAST(strptime(dateutc, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS kickoff, duration,
  CASE WHEN duration = 'Regular' THEN 90 ELSE 120 END AS full_time, NULLIF(winner, 0) AS winner, venue, gameweek
FROM m
"""

_MINUTE_ROWS_SQL = f"""
WITH {_MATCH_TEAMS_SQL},
lu AS (SELECT match_id, team_id, ft, unnest(f.lineup) AS u FROM t),
be AS (SELECT match_id, team_id, ft, unnest(f.bench) AS u FROM t),
su AS (SELECT match_id, team_id, ft, unnest(f.substitutions) AS s FROM t),
r AS (
  SELECT match_id, team_id, ft, u.player_id AS player_id, 1 AS lu, 0 AS bench, 0 AS sub, 0 AS mins FROM lu
  UNION ALL SELECT match_id, team_id, ft, u.player_id, 0, 1, 0, 0 FROM be
  UNION ALL SELECT match_id, team_id, ft, s.player_in, 0, 0, 1, ft - s.minute FROM su
  UNION ALL SELECT match_id, team_id, ft, s.player_out, 0, 0, 1, -(ft - s.minute) FROM su
),
g AS (SELECT match_id, team_id, player_id, MAX(ft) AS ft, MAX(lu) AS lu, MAX(bench) AS bench, MAX(sub) AS sub, SUM(mins) AS mins
      FROM r WHERE player_id IS NOT NULL GROUP BY match_id, team_id, player_id)
"""

MINUTES_PLAYED_SQL = _MINUTE_ROWS_SQL + """
SELECT match_id, team_id, player_id, CAST(lu * ft + mins AS INTEGER) AS minutes FROM g WHERE bench = 1 OR sub = 1
"""

MINUTES_PLAYED_CORRECTED_SQL = _MINUTE_ROWS_SQL + """
SELECT match_id, team_id, player_id, CAST(LEAST(GREATEST(lu * ft + mins, 0), ft) AS INTEGER) AS minutes FROM g
"""

_MEMBERS_SQL = f"""
WITH {_MATCH_TEAMS_SQL},
lu AS (SELECT match_id, team_id, kickoff, unnest(f.lineup) AS u, TRUE AS started FROM t),
be AS (SELECT match_id, team_id, kickoff, unnest(f.bench) AS u, FALSE AS started FROM t),
mem AS (SELECT * FROM lu UNION ALL SELECT * FROM be)
"""

MATCH_SQUADS_SQL = _MEMBERS_SQL + """
SELECT match_id, team_id, u.player_id AS player_id, started,
  COALESCE(TRY_CAST(u.goals AS INTEGER), 0) AS goals, COALESCE(TRY_CAST(u.own_goals AS INTEGER), 0) AS own_goals,
  COALESCE(TRY_CAST(u.yellow_cards AS INTEGER), 0) AS yellow_card_minute, COALESCE(TRY_CAST(u.red_cards AS INTEGER), 0) AS red_card_minute,
  kickoff
FROM mem
"""

MATCH_PROFILES_SQL = _MEMBERS_SQL + f""",
agg AS (
  SELECT match_id,
    list_sort(COALESCE(list(u.player_id) FILTER (WHERE u.yellow_cards <> '0'), [])) AS yellow_cards,
    list_sort(COALESCE(list(u.player_id) FILTER (WHERE u.red_cards <> '0'), [])) AS red_cards,
    list_sort(COALESCE(list({{'player_id': u.player_id, 'team_id': team_id, 'count': COALESCE(TRY_CAST(u.goals AS INTEGER), 0)}})
      FILTER (WHERE COALESCE(TRY_CAST(u.goals AS INTEGER), 0) > 0), [])) AS goals,
    list_sort(COALESCE(list({{'player_id': u.player_id, 'team_id': team_id, 'count': COALESCE(TRY_CAST(u.own_goals AS INTEGER), 0)}})
      FILTER (WHERE COALESCE(TRY_CAST(u.own_goals AS INTEGER), 0) > 0), [])) AS own_goals
  FROM mem GROUP BY match_id
),
h AS ({MATCH_HEADERS_SQL})
SELECT h.match_id, h.kickoff, h.duration, h.winner, h.venue, h.gameweek,
  COALESCE(agg.yellow_cards, []) AS yellow_cards, COALESCE(agg.red_cards, []) AS red_cards,
  COALESCE(agg.goals, []) AS goals, COALESCE(agg.own_goals, []) AS own_goals
FROM h LEFT JOIN agg USING (match_id)
"""

PLAYER_MATCH_METRICS_SQL = f"""
WITH tot AS ({PLAYER_MATCH_TOTALS_SQL}),
mins AS ({MINUTES_PLAYED_SQL}),
j AS (SELECT tot.*, COALESCE(mins.minutes, 90) AS minutes FROM tot LEFT JOIN mins USING (match_id, team_id, player_id)),
r AS (
  SELECT match_id, player_id, team_id, minutes, fouls, own_goals,
    COALESCE((accurate_normal_pass + 2 * key_pass) / NULLIF(normal_pass + 2 * key_pass, 0), 0) AS pa,
    (duels_won + 0.5 * neutral_duels) / NULLIF(total_duels, 0) AS de,
    (effective_free_kicks + penalties_scored) / NULLIF(total_free_kicks, 0) AS fk,
    (on_target_goal + 0.5 * on_target_no_goal) / NULLIF(total_free_kicks, 0) AS se
  FROM j
),
c AS (SELECT *, (pa + de + fk + se) / 4 * CASE WHEN minutes = 90 THEN 1.05 ELSE minutes / 90 END AS contribution FROM r)
SELECT match_id, player_id, team_id, minutes,
  CAST(pa AS DOUBLE) AS pass_accuracy, CAST(COALESCE(de, 0) AS DOUBLE) AS duel_effectiveness,
  CAST(COALESCE(fk, 0) AS DOUBLE) AS free_kick_effectiveness, CAST(COALESCE(se, 0) AS DOUBLE) AS shot_effectiveness,
  CAST(COALESCE(contribution, 0) AS DOUBLE) AS contribution,
  CAST(COALESCE(contribution - 0.05 * fouls - 0.005 * own_goals, 0) AS DOUBLE) AS performance
FROM c
"""

PLAYER_MATCH_METRICS_CORRECTED_SQL = f"""
WITH tot AS ({PLAYER_MATCH_TOTALS_SQL}),
mins AS ({MINUTES_PLAYED_CORRECTED_SQL}),
j AS (SELECT tot.*, COALESCE(mins.minutes, 90) AS minutes FROM tot LEFT JOIN mins USING (match_id, team_id, player_id)),
r AS (
  SELECT match_id, player_id, team_id, minutes, fouls, own_goals,
    COALESCE((accurate_normal_pass + accurate_key_pass) / NULLIF(normal_pass + key_pass, 0), 0) AS pa,
    COALESCE((duels_won + 0.5 * neutral_duels) / NULLIF(total_duels, 0), 0) AS de,
    COALESCE((effective_free_kicks + penalties_scored) / NULLIF(total_free_kicks, 0), 0) AS fk,
    COALESCE((on_target_goal + 0.5 * on_target_no_goal) / NULLIF(total_shots, 0), 0) AS se
  FROM j
),
c AS (SELECT *, (pa + de + fk + se) / 4 * CASE WHEN minutes = 90 THEN 1.05 ELSE minutes / 90 END AS contribution FROM r)
SELECT match_id, player_id, team_id, minutes,
  CAST(pa AS DOUBLE) AS pass_accuracy, CAST(de AS DOUBLE) AS duel_effectiveness,
  CAST(fk AS DOUBLE) AS free_kick_effectiveness, CAST(se AS DOUBLE) AS shot_effectiveness,
  CAST(contribution AS DOUBLE) AS contribution,
  CAST(contribution - 0.05 * fouls - 0.005 * own_goals AS DOUBLE) AS performance
FROM c
"""

MATCH_RATINGS_SQL = f"""
WITH pm AS ({PLAYER_MATCH_METRICS_SQL}),
r AS (SELECT match_id, player_id, team_id, FLOOR((0.5 + performance) / 2 * 100000 + 0.5) / 100000 AS rating FROM pm)
SELECT match_id, player_id, team_id, rating, FLOOR((rating - 0.5) * 100000 + 0.5) / 100000 AS change FROM r
"""

FINAL_RATINGS_SQL = f"""
WITH r AS ({MATCH_RATINGS_SQL})
SELECT player_id, arg_max(rating, match_id * 1000000000 + team_id) AS rating, COUNT(*) AS matches FROM r GROUP BY player_id
"""

CAREER_TOTALS_SQL = f"""
WITH pm AS ({PLAYER_MATCH_METRICS_SQL}),
tot AS ({PLAYER_MATCH_TOTALS_SQL})
SELECT pm.player_id, COUNT(*) AS matches, SUM(tot.fouls) AS fouls, SUM(tot.own_goals) AS own_goals,
  AVG(pm.pass_accuracy) AS pass_accuracy, AVG(pm.shot_effectiveness) AS shot_effectiveness
FROM pm JOIN tot USING (match_id, player_id, team_id) GROUP BY pm.player_id
"""

PLAYER_FORM_WINDOWS_SQL = f"""
WITH pm AS ({PLAYER_MATCH_METRICS_SQL})
SELECT match_id, player_id, team_id, performance, COUNT(*) OVER w AS window_matches, AVG(performance) OVER w AS form
FROM pm WINDOW w AS (PARTITION BY player_id ORDER BY match_id, team_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

LEAGUE_TABLE_SQL = """
WITH m AS (SELECT * FROM matches WHERE status = 'Played' QUALIFY row_number() OVER (PARTITION BY wy_id) = 1),
e AS (SELECT wy_id, gameweek, winner, unnest(map_entries(teams_data)) AS t FROM m),
s AS (SELECT wy_id, gameweek, winner, CAST(t.key AS BIGINT) AS team_id, COALESCE(t.value.score, 0) AS score FROM e),
r AS (SELECT a.*, COALESCE(b.score, 0) AS other FROM s a LEFT JOIN s b ON a.wy_id = b.wy_id AND a.team_id <> b.team_id),
g AS (SELECT DISTINCT team_id, gameweek FROM r)
SELECT g.team_id, g.gameweek, COALESCE(ANY_VALUE(teams.name), CAST(g.team_id AS VARCHAR)) AS team, COUNT(*) AS played,
  COUNT(*) FILTER (WHERE winner = g.team_id) AS won, COUNT(*) FILTER (WHERE winner = 0) AS drawn,
  COUNT(*) FILTER (WHERE winner NOT IN (0, g.team_id)) AS lost, SUM(score) AS goals_for, SUM(other) AS goals_against,
  3 * COUNT(*) FILTER (WHERE winner = g.team_id) + COUNT(*) FILTER (WHERE winner = 0) AS points
FROM g JOIN r ON r.team_id = g.team_id AND r.gameweek <= g.gameweek LEFT JOIN teams ON teams.team_id = g.team_id
GROUP BY g.team_id, g.gameweek
"""
