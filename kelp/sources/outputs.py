"""Writing logs, updating results and quarantines.

The sink shapes:

- ``append_log``: append records to an output folder. Re-running over the same
  input adds nothing new, because rows whose key columns are already present
  are skipped (a left anti join against what the folder holds).
- ``write_batch_updates`` / ``read_latest_updates``: an updating result is
  published as batches of keyed records under ``batch_id=N/``. Each attempt
  at a batch writes its own ``attempt=<id>/`` folder and then a
  ``_COMPLETE`` marker in it; readers take one completed attempt per batch
  id and skip unfinished ones. A batch replayed after a failure therefore
  never counts twice, and nothing is deleted.
- ``write_version`` / ``latest_version``: several tables that belong together
  and are replaced together, one run after the other.
- ``checkpoint_root``: the shared folder for checkpoints and staged tables,
  taken from the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPLETE_MARKER = "_COMPLETE"
SNAPSHOTS = "snapshots"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    Uses the cluster's checkpoint folder: the SparkContext's, else the
    session's ``spark.checkpoint.dir`` (which then becomes the SparkContext's
    too, so ``DataFrame.checkpoint`` can use it). When neither is set, a
    session on one machine takes a fresh folder under the system temp folder;
    on a cluster, whose machines do not share that one, this is an error.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="kelp-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    For an intermediate result that later steps read more than once (for
    example decoded transactions feeding both a window and an aggregate): it
    is written to the session's checkpoint folder, which survives the loss of
    an executor, and read back from there.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def append_log(df: DataFrame, path: str, key_cols: list[str]) -> None:
    """Append rows to a parquet log folder, skipping rows already there.

    Of the existing log only the key columns are read, and only between the
    lowest and the highest first key column of the new rows: by their stored
    ranges Spark passes over all other parts of a log that was written in order.
    """
    spark = df.sparkSession
    new_rows = df
    if _exists(spark, path):
        df = materialize(df)
        first = F.col(key_cols[0])
        low, high = df.agg(F.min(first), F.max(first)).first()
        present = spark.read.parquet(path).where(first.between(F.lit(low), F.lit(high))).select(*key_cols)
        new_rows = df.join(present, on=key_cols, how="left_anti")
    new_rows.write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole result to a new location; an existing one is an error."""
    df.write.mode("errorifexists").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_batch_updates(batch_df: DataFrame, batch_id: int, path: str) -> None:
    """Publish one micro-batch of keyed updates, exactly once per batch id.

    The attempt goes to ``<path>/batch_id=<N>/attempt=<id>`` and is marked
    complete once written. A replay of the batch (same input and state, so
    the same rows) adds another attempt; readers use one.
    """
    spark = batch_df.sparkSession
    target = os.path.join(path, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")
    batch_df.write.mode("errorifexists").parquet(target)
    marker, fs = _fs(spark, os.path.join(target, COMPLETE_MARKER))
    fs.create(marker, False).close()


def _completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first completed attempt in ``folder``, in name order; all of them hold the same rows."""
    path, fs = _fs(spark, folder)
    if not fs.exists(path):
        return None
    jvm = spark.sparkContext._jvm
    attempts = sorted(
        a.getPath().toString()
        for a in fs.listStatus(path)
        if a.isDirectory()
        and a.getPath().getName().startswith("attempt=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), COMPLETE_MARKER))
    )
    return attempts[0] if attempts else None


def completed_batch(spark: SparkSession, path: str, batch_id: int) -> str | None:
    """The completed attempt folder of one published batch, if there is one."""
    return _completed_attempt(spark, os.path.join(path, f"batch_id={batch_id}"))


def _numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers of the folders ``<prefix>N`` in ``path``, ascending."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(root) if f.isDirectory()]
    return sorted(int(n.removeprefix(prefix)) for n in names if n.startswith(prefix))


def completed_batches(spark: SparkSession, path: str, after: int = -1) -> list[str]:
    """One completed attempt folder per published batch id above ``after``, in batch order.

    When a batch has several completed attempts (a replay after a failure
    that struck after the marker), one is used; they hold the same rows.
    """
    later = [n for n in _numbered(spark, path, "batch_id=") if n > after]
    return [attempt for n in later if (attempt := completed_batch(spark, path, n))]


def compact_updates(spark: SparkSession, path: str, key_cols: list[str], schema: T.StructType) -> int | None:
    """Store the current table of a published update log beside its batches.

    The snapshot is named after the last batch that it holds. From then on
    ``read_latest_updates`` opens only the newest snapshot and later batches.
    A snapshot that was not finished is ignored. Returns the batch's number,
    or None if there is nothing new to store.
    """
    last = max((n for n in _numbered(spark, path, "batch_id=") if completed_batch(spark, path, n)), default=None)
    held = _newest_snapshot(spark, path)
    if last is None or (held and held[0] >= last):
        return None
    current = read_latest_updates(spark, path, key_cols, schema, through=last)
    target = os.path.join(path, SNAPSHOTS, f"through={last}", f"attempt={uuid.uuid4().hex}")
    current.write.mode("errorifexists").parquet(target)
    marker, fs = _fs(spark, os.path.join(target, COMPLETE_MARKER))
    fs.create(marker, False).close()
    return last


def write_version(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> None:
    """Store tables that belong together as the newest version in ``path``.

    They count once all of them are written; a run that fails before that
    leaves the version before it in force. One run may write at a time.
    """
    number = max(_numbered(spark, path, "version="), default=0) + 1
    target = os.path.join(path, f"version={number}", f"attempt={uuid.uuid4().hex}")
    for name, table in tables.items():
        write_table(table, os.path.join(target, name))
    marker, fs = _fs(spark, os.path.join(target, COMPLETE_MARKER))
    fs.create(marker, False).close()


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version in ``path``, which holds one folder per table."""
    for number in reversed(_numbered(spark, path, "version=")):
        attempt = _completed_attempt(spark, os.path.join(path, f"version={number}"))
        if attempt:
            return attempt
    return None


def _newest_snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    folder = os.path.join(path, SNAPSHOTS)
    for number in reversed(_numbered(spark, folder, "through=")):
        attempt = _completed_attempt(spark, os.path.join(folder, f"through={number}"))
        if attempt:
            return number, attempt
    return None


def read_latest_updates(
    spark: SparkSession, path: str, key_cols: list[str], schema=None, through: int | None = None
) -> DataFrame:
    """Current table of a published update log: each key's latest record.

    Only completed batches are read, up to ``through`` if given; within them
    the record from the highest batch id wins. If ``compact_updates`` has
    stored a snapshot, only later batches are opened besides. A grouped
    ``max_by`` over the batch id combines map-side, so a key updated in every
    batch costs one row per task before the shuffle.
    """
    snapshot = _newest_snapshot(spark, path)
    batches = completed_batches(spark, path, snapshot[0] if snapshot else -1)
    if through is not None:
        batches = [b for b in batches if int(b.split("batch_id=")[1].split("/")[0]) <= through]
    if not batches and not snapshot:
        if schema is None:
            raise ValueError(f"no completed batches under {path}")
        return spark.createDataFrame([], schema)
    frames = []
    if snapshot:
        stored = spark.read if schema is None else spark.read.schema(schema)
        frames.append(stored.parquet(snapshot[1]).withColumn("batch_id", F.lit(snapshot[0]).cast("long")))
    if batches:
        reader = spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(
                T.StructType(list(schema.fields)).add("batch_id", T.LongType()).add("attempt", T.StringType())
            )
        frames.append(reader.parquet(*batches).drop("attempt").withColumn("batch_id", F.col("batch_id").cast("long")))
    df = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    values = [c for c in df.columns if c not in key_cols and c != "batch_id"]
    if bool(snapshot) + len(batches) == 1:
        # A batch holds a key once, so there is nothing to choose from.
        return df.select(*key_cols, *values)
    latest = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_latest")
    )
    return latest.select(*key_cols, *[F.col(f"_latest.{c}").alias(c) for c in values])


def snapshot_updates(
    spark: SparkSession, path: str, key_cols: list[str], out_path: str, schema=None
) -> None:
    """Write the current table of a published update log to a new location.

    A long-running stream adds one batch folder per trigger, so reading its
    current table costs more over time. A snapshot (latest record per key
    from completed batches) compacts it into one table that readers can use
    instead; the batch folders are left as they are.
    """
    write_table(read_latest_updates(spark, path, key_cols, schema), out_path)
