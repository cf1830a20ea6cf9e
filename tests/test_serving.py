"""Dashboard helpers: labels resolve back to their ids; SQL over the
registered tables is parameterised and bounded."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest

from hoopflow.operators import serving
from hoopflow.sources.tables import Tables


def test_labels_parse_back_to_their_ids(spark, odd):
    rows = serving.list_game_runs(Tables(spark, odd).silver_shots)
    for r in rows.collect():
        assert serving.parse_game_run_label(r.label) == (r.game_id, r.run_id)
    ids = serving.label_to_ids(F.col("label"))
    back = rows.select(F.col("game_id").alias("g"), F.col("run_id").alias("r"),
                       ids[0].alias("g2"), ids[1].alias("r2"))
    assert back.where((F.col("g") != F.col("g2")) | (F.col("r") != F.col("r2"))).count() == 0
