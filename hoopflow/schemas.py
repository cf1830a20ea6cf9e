"""Column names and types of every stored layer.

The names are the data contract between stages, so they live in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()

#: The fifteen SHOT event fields, in the order bronze rows carry them.
SHOT_FIELDS: list[tuple[str, T.DataType]] = [
    ("type", S), ("run_id", L), ("event_id", L), ("game_id", L), ("period", L),
    ("player_id", L), ("result", L), ("score_after_shot", S),
    ("score_diff_after", L), ("score_diff_before", L), ("shot_type", S),
    ("time", S), ("x", D), ("y", D), ("emitted_at", S),
]
SHOT_FIELD_NAMES = [name for name, _ in SHOT_FIELDS]

#: Members of a RUN_END marker.
RUN_END_FIELDS: list[tuple[str, T.DataType]] = [
    ("type", S), ("run_id", L), ("game_id", L), ("shots_sent", L), ("emitted_at", S),
]

#: Bronze lines as stored: the raw JSON text plus the folder partition values.
BRONZE_SCHEMA = T.StructType([
    T.StructField("value", S), T.StructField("game_id", L),
    T.StructField("run_id", L), T.StructField("date", T.DateType()),
])

#: Columns the refinement derives from each shot, in table order.
DERIVED_COLUMNS = [
    "shot_distance", "is_three_pointer", "shot_angle_degrees", "shot_made",
    "shot_value", "points_scored", "processing_timestamp", "shot_zone",
    "quarter", "is_valid_coordinates", "is_valid_shot_type",
]

#: The refined (silver) table: 15 payload fields, landing date, 11 derived.
SILVER_COLUMNS = SHOT_FIELD_NAMES + ["date"] + DERIVED_COLUMNS

SILVER_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in SHOT_FIELDS]
    + [T.StructField("date", T.DateType()),
       T.StructField("shot_distance", D), T.StructField("is_three_pointer", T.IntegerType()),
       T.StructField("shot_angle_degrees", D), T.StructField("shot_made", T.IntegerType()),
       T.StructField("shot_value", T.IntegerType()), T.StructField("points_scored", T.IntegerType()),
       T.StructField("processing_timestamp", T.TimestampType()), T.StructField("shot_zone", S),
       T.StructField("quarter", L), T.StructField("is_valid_coordinates", T.BooleanType()),
       T.StructField("is_valid_shot_type", T.BooleanType())])

#: Topic messages as a Kafka source (or its offline copy) delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", S), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", L), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: Source tables.
SHOT_SOURCE_COLUMNS = [
    "id", "game_id", "player_id", "result", "x", "y", "shot_type", "period", "time",
    "score_after_shot", "score_differential_after_shot", "score_differential_before_shot",
]

LEDGER_SCHEMA = T.StructType([
    T.StructField("run_id", L), T.StructField("game_id", L), T.StructField("status", S),
    T.StructField("finished_at", T.TimestampType()), T.StructField("error_message", S),
])

CURSOR_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("last_processed_game_id", L),
])

#: Partition columns of run-scoped tables.
RUN_KEYS = ["game_id", "run_id"]
SHOT_KEY = ["game_id", "run_id", "event_id"]

#: The six gold tables and their partition columns.
GOLD_PARTITIONS = {
    "player_stats": ["game_id", "run_id"],
    "game_stats": ["game_id", "run_id"],
    "shot_chart_data": ["game_id", "run_id", "player_id"],
    "temporal_trends": ["game_id", "run_id"],
    "shot_zone_analysis": ["game_id", "run_id"],
    "player_performance_summary": ["game_id", "run_id"],
}
