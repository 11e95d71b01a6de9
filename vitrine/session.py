"""Session settings the jobs are designed for, and the shared work folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the plans rely on: adaptive execution re-plans joins from measured sizes (broadcasting only sides
# measured under the threshold), coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "vitrine") -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints: the session's checkpoint directory.

    On a cluster it must be set (`spark.checkpoint.dir`) to storage every executor can reach, and it is read from the
    session. Only a local-mode session without one gets a fresh temporary folder, since there the driver's disk is
    the only disk.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    root = jdir.get() if jdir.isDefined() else spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster before running this job")
        root = tempfile.mkdtemp(prefix="vitrine-work-")
    if not jdir.isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the work root for one run of a writing job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and return a DataFrame that reads it back.

    Used where a result feeds several passes (global ranks, model training): the passes read the stored rows
    instead of recomputing the plan from the feeds, and a lost executor costs no recomputation upstream.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Up to this many keys, a copy on every executor costs less than sending whole tables to where their keys are.
FEW_KEYS = 2_000_000


def stored_keys(keys: DataFrame) -> tuple[DataFrame, bool]:
    """The rows of a narrow table, read back from the work folder, and whether they are few.

    Few rows are marked for broadcast, so that tables joined to them stay where they are; more are joined as usual.
    """
    folder = fresh_folder(keys.sparkSession, "keys")
    keys.write.parquet(folder)
    stored = keys.sparkSession.read.schema(keys.schema).parquet(folder)
    few = stored.count() <= FEW_KEYS
    return (F.broadcast(stored) if few else stored), few


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob `pattern` on the file system it names (local, HDFS, object stores).

    Unlike a DataFrame reader, this also lists names starting with `_`, such as the `_SUCCESS` files that Spark's
    job commit writes, which mark a finished table.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(path)
    if matches is None:
        return []
    return sorted(str(status.getPath().toString()) for status in matches)
