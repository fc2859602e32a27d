"""Where jobs keep what they write, and how they cut lineage.

Stored tables and streaming checkpoints live under a shared folder that every
executor can reach. It is taken from the session: `spark.cohortkit.storeDir`
when set, else a `cohortkit` folder under the cluster's checkpoint folder
(`spark.checkpoint.dir` or the context's checkpoint directory). Only a
single-machine session (`local` master), where every folder is shared by
construction, falls back to a fresh folder of its own; on a cluster a missing
setting is an error.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

STORE_CONF = "spark.cohortkit.storeDir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def store_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and stream checkpoints."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if not base and spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="cohortkit-")
        spark.conf.set(STORE_CONF, base)
        return base
    if not base:
        raise RuntimeError(
            f"no shared folder configured: set {STORE_CONF} or spark.checkpoint.dir to a path "
            "every executor can reach"
        )
    return f"{base.rstrip('/')}/cohortkit"


def store_path(spark: SparkSession, name: str) -> str:
    return f"{store_root(spark)}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the reliable checkpoint folder and continue from the written copy.

    Used for small intermediate results that several later joins read (the
    cohort), so they are computed once, their size is known, and a lost
    executor does not force recomputing them. Without a checkpoint folder the
    copy goes to the store folder; on a cluster with neither this is an error.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark) or f"{store_root(spark)}/checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def run_location(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job's stored output and stream checkpoints for one source folder.

    Separate source folders get separate locations, so a stream checkpoint is
    never resumed against different input.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return store_path(spark, f"{job}/{digest}")


# ---------------------------------------------------------------- published result tables

RUN = "run"


def _run_folders(spark: SparkSession, path: str) -> dict[int, bool]:
    """Run number -> whether that run committed (its `_SUCCESS` marker exists), for the table at `path`."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return {}
    runs = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{RUN}="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            runs[int(name[len(RUN) + 1:])] = bool(fs.exists(marker))
    return runs


def run_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the committed runs of the table at `path`."""
    return sorted(n for n, committed in _run_folders(spark, path).items() if committed)


def read_published(spark: SparkSession, path: str, schema: StructType, run: int | None = None) -> DataFrame:
    """The rows of run `run` (default: the newest committed run) of the table at `path`."""
    if run is None:
        runs = run_numbers(spark, path)
        if not runs:
            raise FileNotFoundError(f"no run of the table at {path} has been written")
        run = runs[-1]
    stored = StructType([*schema.fields, StructField(RUN, LongType())])
    return spark.read.schema(stored).option("basePath", path).parquet(f"{path}/{RUN}={run}").drop(RUN)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new run of the table at `path` and return that run's rows.

    Each run is written to its own folder `run=<n>`, numbered above every
    existing folder, and becomes the current contents once its job commits
    (the committer's `_SUCCESS` marker): readers take the newest committed
    run, so a run replaces the previous one without deleting anything. A run
    stopped midway leaves an uncommitted folder that readers skip, and the
    rerun takes the next number. Older runs stay for audit until the
    deployment's retention removes them. Writing a plain folder per run
    needs no sort by a partition column.
    """
    spark = df.sparkSession
    run = max(_run_folders(spark, path), default=-1) + 1
    df.write.mode("errorifexists").parquet(f"{path}/{RUN}={run}")
    return read_published(spark, path, df.schema, run)


def output_path(spark: SparkSession, job: str, source: str) -> str:
    """Folder of the published result table of `job` over the tables in `source`."""
    return f"{run_location(spark, job, source)}/table"
