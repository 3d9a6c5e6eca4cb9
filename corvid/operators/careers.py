"""Career totals, player features, k-means clusters and the cold-start adjustment.

Players with fewer than five matches have too little history for their own
rating and chemistry, so those are replaced by values of the cluster they
fall in. Clustering uses MLlib's distributed k-means; its centres (k rows
of seven numbers) are the only values brought to the Spark driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.operators.chemistry import pair_ends

FEATURES = ("matches", "player_id", "fouls", "own_goals", "pass_accuracy", "shot_effectiveness", "rating")
COLD_START_MATCHES = 5
CENTRE_TOLERANCE = 1e-12  # relative change of a centre coordinate treated as none


def career_totals(metrics: DataFrame) -> DataFrame:
    """(player_id, matches, fouls, own_goals, pass_accuracy, shot_effectiveness).

    ``metrics`` are per-match rows carrying ``fouls`` and ``own_goals``; the
    means are plain means of the per-match values.
    """
    return metrics.groupBy("player_id").agg(
        F.count("*").alias("matches"),
        F.sum("fouls").cast("bigint").alias("fouls"),
        F.sum("own_goals").cast("bigint").alias("own_goals"),
        F.avg("pass_accuracy").alias("pass_accuracy"),
        F.avg("shot_effectiveness").alias("shot_effectiveness"),
    )


def career_ratings(careers: DataFrame, finals: DataFrame) -> DataFrame:
    """Career totals with the final rating, for players present in both."""
    return careers.join(finals.select("player_id", "rating"), "player_id")


def player_features(career_rated: DataFrame) -> DataFrame:
    """(player_id, features): the seven numbers, unscaled, as array<double>."""
    return career_rated.select("player_id", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"))


def _sq_dist(features: Column, centre: list[float]) -> Column:
    total = F.lit(0.0)
    for i, c in enumerate(centre):
        total = total + F.pow(features[i] - F.lit(float(c)), 2)
    return total


def _nearest(features: Column, centres: dict[int, list[float]]) -> tuple[Column, Column]:
    """(cluster of the nearest centre, its squared distance) as columns."""
    best_id, best_d = None, None
    for cid, centre in centres.items():
        d = _sq_dist(features, centre)
        if best_id is None:
            best_id, best_d = F.lit(cid), d
        else:
            closer = d < best_d
            best_id = F.when(closer, F.lit(cid)).otherwise(best_id)
            best_d = F.when(closer, d).otherwise(best_d)
    return best_id, best_d


def _means_by_nearest(data: DataFrame, centres: dict[int, list[float]], width: int) -> dict[int, list[float]]:
    """Mean feature vector of the points nearest to each centre (one aggregation)."""
    nearest, _ = _nearest(F.col("features"), centres)
    rows = data.groupBy(nearest.alias("cluster")).agg(*[F.avg(F.col("features")[i]).alias(f"f{i}") for i in range(width)]).collect()
    return {r["cluster"]: [r[f"f{i}"] for i in range(width)] for r in rows}


def _same_centres(a: dict[int, list[float]], b: dict[int, list[float]]) -> bool:
    if a.keys() != b.keys():
        return False
    return all(abs(x - y) <= CENTRE_TOLERANCE * (1.0 + abs(x)) for c in a for x, y in zip(a[c], b[c]))


def standardized_features(career_rated: DataFrame) -> DataFrame:
    """(player_id, features): how a player plays, each feature less its mean and over its deviation.

    The player id is no feature, so renumbering players changes nothing. A
    feature that is equal for all players is 0.
    """
    names = [name for name in FEATURES if name != "player_id"]
    spread = career_rated.agg(*[F.struct(F.avg(n).alias("mean"), F.stddev_pop(n).alias("sd")).alias(n) for n in names])

    def scaled(name: str) -> Column:
        return F.when(F.col(f"s.{name}.sd") > 0, (F.col(name) - F.col(f"s.{name}.mean")) / F.col(f"s.{name}.sd")).otherwise(0.0)

    one_row = F.broadcast(spread.select(F.struct("*").alias("s")))
    return career_rated.join(one_row).select("player_id", F.array(*[scaled(n) for n in names]).alias("features"))


def cluster_players(
    features: DataFrame, k: int = 5, seed: int = 1, max_iter: int = 200, max_rounds: int = 500, width: int = len(FEATURES)
) -> DataFrame:
    """(player_id, cluster, centre): k-means groups with each centre the mean of its members.

    MLlib fits the model; Lloyd rounds then continue from its centres until
    they are the means of the points nearest to them, so every player is
    nearest to the centre of its own cluster. Each round is one aggregation
    with the k centres as literals, so the plan does not grow. Centres that
    still move after ``max_rounds`` are an error. ``width`` is the number of
    features.
    """
    data = features.select("player_id", "features").persist()
    vectors = data.select(array_to_vector("features").alias("v"))
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=max_iter, tol=CENTRE_TOLERANCE).fit(vectors)
    centres = {i: [float(x) for x in c] for i, c in enumerate(model.clusterCenters())}
    for _ in range(max_rounds):
        means = _means_by_nearest(data, centres, width)
        if _same_centres(means, centres):
            centres = means
            break
        centres = means
    else:
        raise RuntimeError(f"the clusters have not settled after {max_rounds} rounds")
    nearest, _ = _nearest(F.col("features"), centres)
    assigned = data.select("player_id", "features", nearest.cast("int").alias("cluster"))
    centre_col = F.lit(None).cast("array<double>")
    for cid, centre in centres.items():
        centre_col = F.when(F.col("cluster") == cid, F.array(*[F.lit(float(c)) for c in centre])).otherwise(centre_col)
    return assigned.select("player_id", "cluster", centre_col.alias("centre"))


def with_centres(clustered: DataFrame) -> DataFrame:
    """(player_id, cluster, centre) with ``centre`` the mean feature vector of the cluster."""
    width = len(FEATURES)
    means = clustered.groupBy("cluster").agg(
        F.array(*[F.avg(F.col("features")[i]) for i in range(width)]).alias("centre")
    )
    # One row per cluster.
    return clustered.join(F.broadcast(means), "cluster").select("player_id", "cluster", "centre")


def cold_start(career_rated: DataFrame, pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """(player_id, cluster, matches, cold_start, rating, chemistry).

    Under five matches: rating is the cluster's mean rating and chemistry
    the mean coefficient over pairs with players of the same cluster (0 with
    none). Otherwise: own rating and mean coefficient over all pairs (0
    with none).
    """
    players = career_rated.select("player_id", "matches", "rating").join(clusters.select("player_id", "cluster"), "player_id")
    cluster_of = clusters.select("player_id", "cluster")
    ends = pair_ends(pairs)
    ends = ends.join(cluster_of, "player_id").join(
        cluster_of.select(F.col("player_id").alias("partner"), F.col("cluster").alias("partner_cluster")), "partner"
    )
    chem = ends.groupBy("player_id").agg(
        F.avg("coef").alias("all_pairs"),
        F.avg(F.when(F.col("cluster") == F.col("partner_cluster"), F.col("coef"))).alias("same_cluster"),
    )
    cluster_rating = players.groupBy("cluster").agg(F.avg("rating").alias("cluster_rating"))
    joined = players.join(chem, "player_id", "left").join(F.broadcast(cluster_rating), "cluster")
    is_cold = F.col("matches") < COLD_START_MATCHES
    return joined.select(
        "player_id",
        "cluster",
        "matches",
        is_cold.alias("cold_start"),
        F.when(is_cold, F.col("cluster_rating")).otherwise(F.col("rating")).alias("rating"),
        F.coalesce(F.when(is_cold, F.col("same_cluster")).otherwise(F.col("all_pairs")), F.lit(0.0)).alias("chemistry"),
    )


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Per cluster: players, cold-start players, mean rating, chemistry and matches."""
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("players"),
        F.count_if("cold_start").alias("cold_start_players"),
        F.avg("rating").alias("mean_rating"),
        F.avg("chemistry").alias("mean_chemistry"),
        F.avg("matches").alias("mean_matches"),
    )
