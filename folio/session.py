"""Session settings and reliable scratch storage.

Jobs that must cut lineage (stable numbering, streaming state) write to the
folder named by ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage; only a local-mode session may fall back to a fresh folder of
its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # MIN, MAX and COUNT of a Parquet column come from file footers (highest ids, newest batch).
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "folio",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable folder for checkpoints and intermediate tables.

    Uses the session's checkpoint directory. When none is set, a local-mode
    session gets a fresh folder of its own; a cluster session is refused,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running folio jobs")
    folder = tempfile.mkdtemp(prefix="folio-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root, for one run's output."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"folio-{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and continue from it.

    Used where recomputation could change a result (sampled range bounds) and
    where a long lineage would otherwise be replayed after a lost executor.
    A written table is computed once (an eager RDD checkpoint computes its
    input twice unless cached), stored column by column, and read back with
    column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()

# Most bytes of rows handed to a Python worker at a time. Spark's own limit is
# 64 MB, which JVM and worker each hold several times over for every running task.
_ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def ship_package(spark: SparkSession) -> None:
    """Make ``folio`` importable by Python workers (once per application).

    Also keeps the rows they get at a time to ``ARROW_BATCH_BYTES`` in this session.

    Steps that run Python inside tasks (the HTML parse, the XML helper)
    reference functions of this package; Spark distributes the zipped package
    to every executor with ``addPyFile``.
    """
    import zipfile

    spark.conf.set(_ARROW_BATCH, ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="folio-pyfiles-")
    archive = os.path.join(folder, "folio.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


# Rows a lookup table may have to be broadcast; beyond it the join shuffles instead.
BROADCAST_MAX_ROWS = 1_000_000
# The same for keys that can be long texts, such as titles.
BROADCAST_MAX_KEYS = 100_000

# Bytes that a byte of Parquet takes in memory: ids and stamps of a few bits become 8 bytes each.
_FILE_COMPRESSION = "spark.sql.sources.fileCompressionFactor"
FILE_COMPRESSION = 10


def plan_for_memory(spark: SparkSession) -> None:
    """Let this session judge stored tables by their size in memory; a factor set before is kept.

    Spark broadcasts a table by the size of its files, and the driver holds a
    broadcast table as a whole.
    """
    if float(spark.conf.get(_FILE_COMPRESSION, "1.0")) == 1.0:
        spark.conf.set(_FILE_COMPRESSION, str(FILE_COMPRESSION))


_BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
_SPARK_BROADCAST_BYTES = 10 << 20
BROADCAST_BYTES = 1 << 20


def limit_broadcasts(spark: SparkSession) -> None:
    """Let Spark broadcast tables of up to ``BROADCAST_BYTES`` only; a limit set before is kept.

    For plans that join dozens of tables again and again: every broadcast table
    passes through the driver, and many of nearly 10 MB add up.
    """
    if spark.conf.get(_BROADCAST_LIMIT).rstrip("b") == str(_SPARK_BROADCAST_BYTES):
        spark.conf.set(_BROADCAST_LIMIT, str(BROADCAST_BYTES))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Meant for tables that are already materialized or cheap to count (one row
    per batch or per partition); a larger table is returned unmarked, so the
    join falls back to a shuffle join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def restrict_to_keys(big: DataFrame, keys: DataFrame, cols: list[str],
                     max_rows: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """Rows of ``big`` whose ``cols`` occur in ``keys``, found without shuffling ``big``.

    For joining a small delta against a large stored table: when the distinct
    keys are at most ``max_rows``, they are broadcast and ``big`` is only
    scanned and filtered. Otherwise ``big`` comes back unchanged and the
    join that follows does the matching, so the result is the same.
    """
    distinct = keys.select(*cols).distinct()
    if distinct.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(distinct), cols, "left_semi")
    return big
