"""Age predictions and win-request checks against a pandas recomputation.

Given the fitted age model, both outputs are fixed: predictions follow from
birth dates, and each win request's status follows from its line-up
validation and the predictions of its resolved, clustered players.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest

from corvid.operators.age_model import DEFAULT_AS_OF
from corvid.plans import football_jobs

RETIRED_BELOW = 0.2


def _model(spark, tables_dir):
    row = football_jobs.age_rating_model(spark, tables_dir).select("slope", "intercept").first()
    return row["slope"], row["intercept"]


def _age_squared(birth, on):
    if birth is None or on is None or pd.isna(birth) or pd.isna(on):
        return None
    return ((on - birth).days / 365.0) ** 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_predicted_ratings_follow_the_model(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    slope, intercept = _model(spark, tables_dir)
    players = pd.read_parquet(os.path.join(tables_dir, "players.parquet"), columns=["player_id", "birth_date"])
    born = players[players["birth_date"].notna()]
    got = football_jobs.predicted_ratings(spark, tables_dir).toPandas()
    assert len(got) == len(born)
    assert sorted(got["player_id"]) == sorted(born["player_id"])
    for row, birth in zip(got.sort_values("player_id").itertuples(), born.sort_values("player_id")["birth_date"]):
        x = _age_squared(birth, DEFAULT_AS_OF)
        predicted = intercept + slope * x
        assert row.x == pytest.approx(x, rel=1e-12)
        assert row.predicted == pytest.approx(predicted, rel=1e-9, abs=1e-12)
        if abs(predicted - RETIRED_BELOW) > 1e-9:
            assert row.retired == (predicted < RETIRED_BELOW)
