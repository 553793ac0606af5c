"""Table sinks: full refresh and keyed merges of the exported tables.

A Parquet overwrite is not atomic, so every sink first stages the rows it is
about to write in the shared work folder, validates the stage (null checks,
emptiness) and only then replaces the target.  A failed parse or a failed
check therefore leaves the previous table untouched, and lazy evaluation
never re-reads or re-parses the input for the checks and the write.  A stage
is removed once its rows have reached the target; after a failure it stays
for inspection.

A run that is stopped while it overwrites a table leaves part of it deleted.  So
a note beside the table names the staged rows before the overwrite begins, and
the next merge into the table writes them again before it reads the table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from campaignlens import schemas
from campaignlens.operators.validate import require_no_nulls


@dataclass(frozen=True)
class WriteResult:
    table: str
    rows: int
    written: bool


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back; cuts the lineage at a shared folder."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def drop_own_stage(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that :func:`stage` wrote earlier in the same job run.

    Callers pass only such paths, once the staged rows have reached their
    targets, so no other data is ever removed.
    """
    hadoop_path, fs = _hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _note_path(path: str) -> str:
    return f"{path.rstrip('/')}_unfinished"


def _overwrite(rows: DataFrame, path: str, partition_by, mode: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _write_note(spark: SparkSession, path: str, staged: str | None, partition_by: tuple[str, ...],
                mode: str) -> None:
    (spark.range(1, numPartitions=1)
     .select(F.lit(staged).cast("string").alias("staged"),
             F.lit(",".join(partition_by)).alias("partitions"), F.lit(mode).alias("mode"))
     .write.mode("overwrite").parquet(_note_path(path)))


def put_in_place(spark: SparkSession, staged_path: str, path: str,
                 partition_by: tuple[str, ...] = (), mode: str = "static") -> None:
    """Overwrite the table at ``path`` with staged rows, so that a stop loses none of them.

    ``mode`` says whether partitions that the new rows lack go (``static``) or
    stay (``dynamic``).  See :func:`finish_overwrite` for what follows a stop.
    """
    _write_note(spark, path, staged_path, partition_by, mode)
    _overwrite(spark.read.parquet(staged_path), path, partition_by, mode)
    drop_own_stage(spark, _note_path(path))


def finish_overwrite(spark: SparkSession, path: str) -> bool:
    """Write the staged rows again that a stopped run was putting in place at ``path``.

    Returns whether there was such a run.  Writing them twice changes nothing, so
    it does not matter how far the run had come.
    """
    note = _note_path(path)
    if not path_exists(spark, f"{note}/_SUCCESS"):
        return False
    last = spark.read.parquet(note).first()
    if last["staged"] is None:
        return False
    if not path_exists(spark, f"{last['staged']}/_SUCCESS"):
        raise FileNotFoundError(f"an overwrite of {path} was stopped, and its rows are no longer "
                                f"at {last['staged']}; restore them, or remove {note} if the "
                                "table is whole")
    partitions = tuple(c for c in last["partitions"].split(",") if c)
    _overwrite(spark.read.parquet(last["staged"]), path, partitions, last["mode"])
    # The note is another run's, so it is replaced by an empty one and not removed.
    _write_note(spark, path, None, partitions, last["mode"])
    return True


def _without_keys(rows: DataFrame, keys: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows whose key is not among ``keys``; nulls in a key match nulls."""
    other = keys.select(*[F.col(k).alias(f"__key_{k}") for k in key])
    match = None
    for k in key:
        cond = rows[k].eqNullSafe(other[f"__key_{k}"])
        match = cond if match is None else match & cond
    return rows.join(other, match, "left_anti")


def stage_with_profile(df: DataFrame, path: str, required) -> tuple[DataFrame, dict]:
    """Stage ``df`` and, in the same pass, count its rows and nulls per required column."""
    observation = Observation(f"profile-{uuid.uuid4().hex}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("__rows"),
                          *[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    staged = stage(observed, path)
    return staged, observation.get


@dataclass(frozen=True)
class StagedTable:
    """New content of a table, written and checked but not yet in its place."""

    table: str
    content: DataFrame
    rows: int
    path: str
    partition_by: tuple[str, ...] = ()

    def replace(self, path: str) -> WriteResult:
        """Put the staged rows in place of the table at ``path``; no rows leave it as it is.

        The overwrite is static: partitions that the new rows lack are removed too.
        """
        spark = self.content.sparkSession
        if self.rows:
            put_in_place(spark, self.path, path, self.partition_by)
        drop_own_stage(spark, self.path)
        return WriteResult(self.table, self.rows, self.rows > 0)


def stage_table(df: DataFrame, staging_path: str, table: str, required,
                partition_by: tuple[str, ...] = ()) -> StagedTable:
    """Write and check the new content of a table without touching the table.

    Nulls in ``required`` columns raise :class:`ValidationError`.  Row and null
    counts are observed while the stage is written, so the check costs no extra
    pass.  A job that replaces several tables stages all of them first: whatever
    fails until then leaves every old table as it was.
    """
    staged, stats = stage_with_profile(df, staging_path, required)
    require_no_nulls(stats, required, table)
    return StagedTable(table, staged, int(stats["__rows"]), staging_path, partition_by)


def stage_events(events: DataFrame, staging_path: str) -> StagedTable:
    """New content of the ``events`` table, partitioned by ``type``."""
    return stage_table(events.select(*schemas.EVENTS.fieldNames()), staging_path, "events",
                       schemas.EVENTS_REQUIRED, partition_by=("type",))


def stage_campaigns(campaigns: DataFrame, staging_path: str) -> StagedTable:
    """New content of the unpartitioned ``campaigns`` table."""
    return stage_table(campaigns.select(*schemas.CAMPAIGNS.fieldNames()), staging_path,
                       "campaigns", schemas.CAMPAIGNS_REQUIRED)


def write_events(events: DataFrame, path: str, staging_path: str) -> WriteResult:
    """Full refresh of the ``events`` table; an empty result leaves the old one in place."""
    return stage_events(events, staging_path).replace(path)


def write_campaigns(campaigns: DataFrame, path: str, staging_path: str) -> WriteResult:
    """Full refresh of the ``campaigns`` table; an empty result leaves the old one in place."""
    return stage_campaigns(campaigns, staging_path).replace(path)


def merge_by_key(spark: SparkSession, updates: DataFrame, path: str, staging_path: str,
                 key: tuple[str, ...], table: str, required=()) -> int:
    """Upsert: rows of ``path`` whose key is in ``updates`` are replaced by the updates.

    Rows of other keys are kept as they are.  The merged content is staged
    and then written over the table; rerunning with the same updates
    changes nothing, also after a run that was stopped at any point.  Returns
    the number of rows in the merged table.
    """
    finish_overwrite(spark, path)
    if required:
        staged_updates, stats = stage_with_profile(updates, f"{staging_path}/updates",
                                                   required)
        require_no_nulls(stats, required, table)
    else:
        staged_updates = stage(updates, f"{staging_path}/updates")
    if path_exists(spark, path):
        old = spark.read.schema(staged_updates.schema).parquet(path)
        keys = staged_updates.select(*key).distinct()
        merged = _without_keys(old, keys, key).unionByName(staged_updates)
    else:
        merged = staged_updates
    stage(merged, f"{staging_path}/merged")
    put_in_place(spark, f"{staging_path}/merged", path)
    drop_own_stage(spark, f"{staging_path}/updates")
    drop_own_stage(spark, f"{staging_path}/merged")
    return spark.read.parquet(path).count()


def merge_partitions(spark: SparkSession, updates: DataFrame, path: str, staging_path: str,
                     key: tuple[str, ...], partition_by: tuple[str, ...]) -> None:
    """Upsert into a partitioned table, rewriting only the partitions the updates touch.

    ``updates`` must hold, for every key it replaces, at least one row (so
    that every touched partition receives rows), and every key must lie in a
    single partition (the partition columns are functions of the key).  The
    touched partitions are rebuilt from their old rows of other keys plus the
    updates, staged, and written with dynamic partition overwrite.  A rerun
    after a stop at any point gives the same table.
    """
    finish_overwrite(spark, path)
    staged_updates = stage(updates, f"{staging_path}/updates")
    if path_exists(spark, path):
        old = spark.read.schema(staged_updates.schema).parquet(path)
        touched = staged_updates.select(*partition_by).distinct()
        keys = staged_updates.select(*key).distinct()
        kept = _without_keys(old.join(touched, list(partition_by), "left_semi"), keys, key)
        source = f"{staging_path}/merged"
        stage(kept.unionByName(staged_updates), source)
    else:
        source = f"{staging_path}/updates"
    put_in_place(spark, source, path, partition_by, "dynamic")
    drop_own_stage(spark, f"{staging_path}/updates")
    if source.endswith("/merged"):
        drop_own_stage(spark, source)
