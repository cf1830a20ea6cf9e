"""Bronze lines to refined shots (silver), and reading silver back.

The refinement is one narrow projection (decode + filter + enrich) and one
shuffle, the de-duplication, hash-partitioned on the full shot key so that a
game holding a third of all shots still spreads over every task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.payload import payload_columns, with_payload
from ..functions.shots import enrichment_columns, is_valid_coordinates, is_valid_shot_type
from ..schemas import SHOT_FIELDS, SHOT_FIELD_NAMES, SILVER_COLUMNS, SHOT_KEY

#: Payload fields besides the line's own run columns.
_PAYLOAD_ONLY = [(n, t) for n, t in SHOT_FIELDS if n not in ("game_id", "run_id")]


def parse_bronze(lines: DataFrame, extra_fields=()) -> DataFrame:
    """Decode each bronze line into the fifteen SHOT fields.

    ``game_id``, ``run_id`` and ``date`` come from the line's own (folder)
    columns, not from the payload; ``value`` is kept for tie-breaking.
    ``extra_fields`` are further (name, type) members to decode, such as a
    field a later producer added.
    """
    fields = _PAYLOAD_ONLY + list(extra_fields)
    staged = with_payload(lines, F.col("value"), fields, ["game_id", "run_id", "date", "value"])
    decoded = payload_columns(F.col("_payload"), fields)
    cols = [F.col(n) if n in ("game_id", "run_id") else decoded[n] for n in SHOT_FIELD_NAMES]
    extras = [decoded[n] for n, _ in extra_fields]
    return staged.select(*cols, *extras, F.col("date"), F.col("value"))


def keep_shots(df: DataFrame) -> DataFrame:
    """Only SHOT events; a NULL type is dropped."""
    return df.where(F.col("type") == F.lit("SHOT"))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop shots missing result, x, y, event_id or game_id.

    ``isNotNull`` rather than ``dropna`` so NaN coordinates are kept.
    """
    cond = None
    for name in ("result", "x", "y", "event_id", "game_id"):
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def dedupe_shots(df: DataFrame) -> DataFrame:
    """One row per (game_id, run_id, event_id).

    The survivor is the copy with the least ``emitted_at``, then the least
    landing ``date``, then the least line text, so the choice does not depend
    on arrival order.
    """
    w = Window.partitionBy(*SHOT_KEY).orderBy(
        F.col("emitted_at").asc_nulls_last(), F.col("date").asc_nulls_last(),
        F.col("value").asc_nulls_last())
    return (df.withColumn("_copy", F.row_number().over(w))
              .where(F.col("_copy") == 1).drop("_copy"))


def enrich(df: DataFrame, now: _dt.datetime | Column) -> DataFrame:
    """Add the eleven derived columns and order columns as the table stores them."""
    now_ts = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    derived = enrichment_columns(now_ts)
    extras = [c for c in df.columns if c not in SILVER_COLUMNS and c != "value"]
    return df.select(*[F.col(c) for c in SHOT_FIELD_NAMES], F.col("date"),
                     *[v.alias(k) for k, v in derived.items()],
                     *[F.col(c) for c in extras])


def to_silver(lines: DataFrame, now: _dt.datetime | Column, extra_fields=()) -> DataFrame:
    """Bronze lines -> refined shots: decode, keep SHOTs, drop incomplete,
    de-duplicate per run, enrich."""
    parsed = parse_bronze(lines, extra_fields)
    return enrich(dedupe_shots(drop_incomplete(keep_shots(parsed))), now)


def latest_copies(silver: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per stored shot: the copy with the latest processing_timestamp.

    Reruns whose delete failed leave a run's shots twice; readers count each
    (game_id, run_id, event_id) once.  With ``columns`` only those columns
    (besides the key and the timestamp) are kept, and ties between copies
    written at the same instant are broken on them alone: the answer is
    deterministic for every query that reads only those columns, and the
    scan reads nothing else.

    One shuffle on the key brings copies together; the window's rank limit
    drops later copies that share a task before it.
    """
    keep = [c for c in (columns if columns is not None else silver.columns)
            if c not in SHOT_KEY and c != "processing_timestamp"]
    order = [F.col("processing_timestamp").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keep]
    w = Window.partitionBy(*SHOT_KEY).orderBy(*order)
    return (silver.select(*SHOT_KEY, "processing_timestamp", *keep)
                  .withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy"))


def with_validity_flags(shots: DataFrame) -> DataFrame:
    """Fill validity flags that are NULL; flags with a value stay."""
    return shots.withColumns({
        "is_valid_coordinates": F.coalesce("is_valid_coordinates", is_valid_coordinates()),
        "is_valid_shot_type": F.coalesce("is_valid_shot_type", is_valid_shot_type())})


def runs_to_repair(silver: DataFrame) -> DataFrame:
    """Runs that hold a shot twice or a NULL validity flag that can be filled."""
    gap = ((F.col("is_valid_coordinates").isNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
           | (F.col("is_valid_shot_type").isNull() & F.col("shot_type").isNotNull()))
    shots = silver.groupBy(*SHOT_KEY).agg(F.count(F.lit(1)).alias("copies"), F.max(gap).alias("gap"))
    return shots.where("copies > 1 OR gap").select("game_id", "run_id").distinct()


def newest_run_per_game(shots: DataFrame) -> DataFrame:
    """Keep each game's shots from its greatest run_id only (replays count once).

    The per-game maximum is a small aggregate (one row per game) joined back
    on game_id; AQE broadcasts it when it is small.
    """
    newest = shots.groupBy("game_id").agg(F.max("run_id").alias("_newest"))
    return (shots.join(newest, "game_id")
                 .where(F.col("run_id") == F.col("_newest")).drop("_newest"))


def latest_pair(df: DataFrame) -> DataFrame:
    """The (game_id, run_id) with the greatest run_id, ties by greatest game_id.

    A single global aggregate over two long columns; run ids compare as
    numbers, so run 10 is newer than run 9.
    """
    top = df.agg(F.max(F.struct("run_id", "game_id")).alias("top"))
    return top.select(F.col("top.game_id").alias("game_id"), F.col("top.run_id").alias("run_id"))
