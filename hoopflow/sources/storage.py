"""Partitioned Parquet tables: replace runs, append with schema growth, compact.

Tables are plain folders partitioned by run (``game_id=/run_id=``), so every
write touches only the run folders it names.  Replacing a run uses Spark's
dynamic partition overwrite for the runs that have rows; a run or player that
disappears in a rerun has its leftover folder overwritten with an empty file
set, so no stale rows survive.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter, Observation, SparkSession, Window, functions as F

from ..operators.ranking import consecutive_number
from ..session import checkpointed, list_in_few_tasks


#: Rows per file for tables holding one row per shot (about 100-200 MB of
#: Parquet); partitions with more rows are split over several tasks.
ROWS_PER_FILE = 2_000_000


def rebalanced(df: DataFrame, partition_cols: list[str], rows_per_file: int | None = None) -> DataFrame:
    """Lay rows out so each output folder is written by as few tasks as its
    size needs.

    Rows are hash-partitioned on the first two partition columns, the run,
    into ``spark.sql.shuffle.partitions`` tasks, so a folder gets one file and
    a run's subfolders (one per player) are made and moved into place together.
    With ``rows_per_file`` the row count of every folder is measured first (one
    small aggregate).  The folders of a run with more rows, and the rows of
    a folder with more, are dealt out over ``ceil(rows / rows_per_file)``
    tasks, so one run holding a third of all rows never lands on a single task.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in partition_cols]
    run = partition_cols[:2]
    if rows_per_file is None:
        # Rows summed up per run lie by run already, but perhaps in a single task. By a hash of
        # the run they are dealt out anew.
        return df.repartition(n, F.xxhash64(*run)).sortWithinPartitions(*keys)
    counts = df.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("_rows"))
    sizes, salts = ["_rows"], {"_salt": (df.columns, "_rows")}
    if len(partition_cols) > len(run):
        counts = counts.withColumn("_run_rows", F.sum("_rows").over(Window.partitionBy(*run)))
        sizes, salts = [*sizes, "_run_rows"], {"_folders": (partition_cols, "_run_rows"), **salts}
    counts = counts.select(*[F.col(c).alias(f"_k_{c}") for c in partition_cols], *sizes)
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in partition_cols]

    def dealt(cols: list[str], rows: str) -> Column:
        return F.pmod(F.xxhash64(*cols), F.greatest(F.lit(1), F.ceil(F.col(rows) / F.lit(rows_per_file))))

    tagged = df.join(counts, reduce(and_, same)).select(
        *[F.col(c) for c in df.columns], *[dealt(*of).alias(name) for name, of in salts.items()])
    return tagged.repartition(n, *run, *salts).sortWithinPartitions(*keys).drop(*salts)


def reader(spark: SparkSession) -> DataFrameReader:
    """``spark.read`` for tables of many folders."""
    list_in_few_tasks(spark)
    return spark.read


#: On a local disk Hadoop sets the permissions of each new file and of its checksum file, and without
#: its native library it starts a process for each.  Files written with these options have no checksum
#: file next to them; Parquet keeps checksums of its own.  Other file systems are not concerned.
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def folder_writer(rows: DataFrame, partition_cols: list[str]) -> DataFrameWriter:
    """``rows.write`` for tables of many folders."""
    return rows.write.options(**NO_CHECKSUM_FILES).partitionBy(*partition_cols)


def _hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def table_exists(spark: SparkSession, path: str) -> bool:
    return _hadoop_path_exists(spark, path)


#: Runs that a filter names one by one; more are given as a range.
LISTED_RUNS = 1000

#: Leftover folders that are emptied at the same time, each by a small job.
CLEARED_AT_ONCE = 16

#: Folder value that Spark writes for a NULL partition column.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def leaf_path(root: str, partition_cols: list[str], values: tuple) -> str:
    parts = "/".join(f"{c}={NULL_PARTITION if v is None else v}" for c, v in zip(partition_cols, values))
    return f"{root.rstrip('/')}/{parts}"


def matching_keys(rows: DataFrame, keys: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``cols`` in which NULL equals NULL."""
    keys = keys.select(*[F.col(c).alias(f"_key_{c}") for c in cols]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in cols]
    return rows.join(keys, reduce(and_, same), how)


def write_folders(df: DataFrame, path: str, partition_cols: list[str], rows_per_file: int | None = None,
                  source: str = "parquet", written: list[Observation] | None = None, new: bool = False, **options: str) -> None:
    """Replace the folders that ``df`` has rows for; all others keep their files.

    A new table has nothing to replace, so its files move into place once, whole runs at a time.  So
    do those of folders that are ``new``.  ``written`` gains an observation of the number of ``rows`` written.
    """
    rows = rebalanced(df, partition_cols, rows_per_file)
    if written is not None:
        written.append(Observation())
        rows = rows.observe(written[-1], F.count(F.lit(1)).alias("rows"))
    writer = folder_writer(rows, partition_cols)
    if new:
        writer = writer.mode("append")
    elif table_exists(df.sparkSession, path):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.format(source).options(**options).save(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str],
                       scope: DataFrame | None = None, scope_cols: list[str] | None = None,
                       rows_per_file: int | None = None, source: str = "parquet",
                       written: list[Observation] | None = None, **options: str) -> None:
    """Make ``path`` hold exactly ``df``'s rows for every run in ``scope``.

    ``scope`` lists the (``scope_cols``) keys being replaced, by default the
    keys present in ``df``.  Leaf partitions of those keys that the new rows
    no longer reach (an empty rerun, a player gone from a rerun) are cleared;
    all other partitions keep their files untouched.  Spark's driver replaces
    folders one by one, so folders that the table lacks are added, which moves
    whole runs.  ``source`` and ``options`` name another file format than
    Parquet; ``written`` gains observations of the number of ``rows`` written.
    """
    spark = df.sparkSession
    scope_cols = scope_cols or partition_cols
    stale: list[tuple] = []
    parts = [(df, False)]
    if table_exists(spark, path):
        if scope is None:
            scope = df.select(*scope_cols).distinct()
        existing = reader(spark).schema(df.schema).format(source).options(**options).load(path).select(*partition_cols)
        if "run_id" in scope_cols:
            existing = existing.where(near_runs(scope) | F.col("run_id").isNull())
        existing = matching_keys(existing, scope, scope_cols, "left_semi")
        sides = existing.select("*", F.lit(True).alias("_old"), F.lit(False).alias("_new")).union(
            df.select(*partition_cols, F.lit(False), F.lit(True)))
        folders = checkpointed(sides.groupBy(*partition_cols).agg(*[F.max(c).alias(c) for c in ("_old", "_new")]))
        kinds = {tuple(r) for r in folders.select("_old", "_new").distinct().collect()}
        if (True, False) in kinds:
            # Only leaf keys cross to the driver, and only those about to be cleared.
            stale = [tuple(r) for r in folders.where("NOT _new").select(*partition_cols).collect()]
        if (True, True) not in kinds:
            parts = [(df, True)]
        elif (False, True) in kinds:
            stored = folders.where("_old AND _new")
            parts = [(matching_keys(df, stored, partition_cols, how), new) for how, new in (("left_semi", False), ("left_anti", True))]
    for rows, new in parts:
        write_folders(rows, path, partition_cols, rows_per_file, source, written, new, **options)
    if stale:
        empty = df.limit(0).drop(*partition_cols)

        def clear(values: tuple) -> None:
            empty.write.options(**NO_CHECKSUM_FILES).mode("overwrite").format(source).options(**options).save(leaf_path(path, partition_cols, values))

        with ThreadPoolExecutor(CLEARED_AT_ONCE) as pool:
            list(pool.map(clear, stale))


def near_runs(runs: DataFrame) -> Column:
    """A condition on ``run_id`` that holds for all of ``runs`` and lets a scan skip most other folders.

    Up to ``LISTED_RUNS`` ids are named exactly.  Of more runs only the
    smallest and largest id reach Spark's driver, and other runs between them
    pass too, so callers match the rows with ``runs`` afterwards.
    """
    ids = [r[0] for r in runs.select("run_id").distinct().limit(LISTED_RUNS + 1).collect()]
    if len(ids) <= LISTED_RUNS:
        return F.col("run_id").isin(ids)
    return F.col("run_id").between(*runs.agg(F.min("run_id"), F.max("run_id")).first())


def only_runs(table: DataFrame, runs: DataFrame, keys: list[str] = ("game_id", "run_id")) -> DataFrame:
    """Rows of a run-partitioned table belonging to ``runs``, read from few other folders."""
    return table.where(near_runs(runs)).join(runs.select(*keys).distinct(), list(keys), "left_semi")


def append_partitions(df: DataFrame, path: str, partition_cols: list[str],
                      rows_per_file: int | None = None) -> None:
    """Append rows; files of existing partitions are never rewritten.

    Columns added by a later write are read back with ``mergeSchema`` so
    older files return NULL for them (see :func:`read_partitioned`).
    """
    folder_writer(rebalanced(df, partition_cols, rows_per_file), partition_cols).mode("append").parquet(path)


def read_partitioned(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    return reader(spark).option("mergeSchema", str(merge_schema).lower()).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      rows_per_file: int | None = ROWS_PER_FILE) -> None:
    """Create a new partitioned table (fails if it exists)."""
    folder_writer(rebalanced(df, partition_cols, rows_per_file), partition_cols).mode("errorifexists").parquet(path)


def partition_files(spark: SparkSession, path: str, partition_cols: list[str]) -> DataFrame:
    """Data files and rows of every partition."""
    t = reader(spark).parquet(path)
    return (t.select(*partition_cols, F.col("_metadata.file_path").alias("file"))
             .groupBy(*partition_cols).agg(F.count_distinct("file").alias("files"), F.count(F.lit(1)).alias("rows")))


def compact_partitions(spark: SparkSession, path: str, partition_cols: list[str],
                       staging: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Rewrite partitions that have more files than their rows need.

    A partition gets the fewest files that hold at most ``rows_per_file`` rows
    each.  Its rows are dealt out by number, a file's worth to a task, so a
    huge partition is spread over many tasks.  Rows are copied to ``staging``
    first (a table cannot be overwritten while it is being read), then written
    back with dynamic partition overwrite, which replaces only the fragmented
    partitions.  Returns how many partitions were rewritten.
    """
    needed = F.ceil(F.col("rows") / F.lit(rows_per_file))
    targets = partition_files(spark, path, partition_cols).where(F.col("files") > needed)
    targets = checkpointed(targets.select(*partition_cols, (needed > 1).alias("_large")))
    n = targets.count()
    if n == 0:
        return 0
    # AQE turns these joins into a broadcast only when the measured size
    # of ``targets`` is under the broadcast threshold.
    rows = reader(spark).parquet(path)
    dealt = (matching_keys(rows, targets.where("NOT _large"), partition_cols, "left_semi")
             .withColumn("_file", F.lit(0).cast("long")))
    large = matching_keys(rows, targets.where("_large"), partition_cols, "left_semi")
    if not targets.where("_large").isEmpty():
        others = [F.col(c) for c in rows.columns if c not in partition_cols]
        numbered = consecutive_number(large, partition_cols, [F.xxhash64(*others), *others], "_row")
        dealt = dealt.unionByName(numbered.select(
            *rows.columns, F.floor((F.col("_row") - 1) / F.lit(rows_per_file)).alias("_file")))
    dealt.write.parquet(staging)
    staged = spark.read.schema(dealt.schema).parquet(staging)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = staged.repartition(tasks, *partition_cols[:2], "_file").sortWithinPartitions(*partition_cols, "_file").drop("_file")
    (folder_writer(merged, partition_cols).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", str(rows_per_file)).parquet(path))
    return n
