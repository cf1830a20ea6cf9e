"""Session helpers: a tuned SparkSession, the shared work folder and the clock."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Snapshot jobs default to this as-of instant so that reruns over the same
#: input reproduce the same rows, including processing timestamps.  Pass an
#: explicit ``now`` (or set ``spark.hoopflow.asOf``) for live runs.
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)

AS_OF_CONF = "spark.hoopflow.asOf"
CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Spark's most tasks for listing a table's folders; by default it starts one for each of up to 10,000 folders.
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(app_name: str = "hoopflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the pipeline.

    AQE re-plans joins and coalesces partitions at run time, skew-join
    splitting is on, and the session time zone is UTC because every timestamp
    in the data model is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def list_in_few_tasks(spark: SparkSession) -> None:
    """Have file listings deal out a table's folders over a few tasks per core.

    A task costs far more than the listing of one folder, in time and in
    what Spark's driver remembers of it, and every read of a table lists it
    anew.  A number that the session already has stays.
    """
    if spark.conf.get(LISTING_TASKS_CONF, None) is None:
        spark.conf.set(LISTING_TASKS_CONF, str(max(64, 4 * spark.sparkContext.defaultParallelism)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job working tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh local folder; on a
    cluster the setting is required, since every executor must see it.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        # Local mode runs in one process on one machine, so a local folder
        # is shared by every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hoopflow-"))
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir to a location every "
            "executor can reach (for example an object-store prefix).")
    return value.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one invocation of a job."""
    return f"{shared_dir(spark)}/hoopflow/{job}-{uuid.uuid4().hex[:12]}"


def resolve_clock(spark: SparkSession, now: _dt.datetime | str | None = None) -> _dt.datetime:
    """The instant a job treats as "now", always timezone-aware UTC."""
    if now is None:
        configured = spark.conf.get(AS_OF_CONF, None)
        now = configured if configured else DEFAULT_AS_OF
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    return now.astimezone(_dt.timezone.utc)


def iso_utc(now: _dt.datetime) -> str:
    """ISO-8601 text with an explicit +00:00 offset, as events carry it."""
    return now.astimezone(_dt.timezone.utc).isoformat()


def checkpointed(df):
    """``df`` written to the shared folder and read back (lineage cut), so
    later steps see fixed rows even if the inputs change or an executor is
    lost."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
