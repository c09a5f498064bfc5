"""Streaming ingestion and the streaming quality report over arriving raw batch files.

Both read raw batch files with a file stream source and do their work in
``foreachBatch``; Spark's checkpoint records which files were taken, and the
catalog tables themselves hold the rest of the state:

* ingestion: every micro-batch ingests its new batches against the catalog as
  stored *before* the lowest of them and rewrites exactly their partitions, so
  a micro-batch replayed after a failure recomputes the same rows; batches
  already loaded (a file delivered twice) are skipped. A batch must arrive
  whole: new rows of a loaded batch stop the stream with an error, as does a
  delta that fails its audit, so no row is lost in silence. Grouping of batches
  into triggers does not change the result, because ``ingest`` gives the same
  ids for many batches at once as for one after another.
* quality: rows are kept once per ``seq`` in a compact table of missing-value
  flags, and each touched batch's report row is recomputed from that table
  and written under the micro-batch; the newest row per batch is the report.

Batches are expected to arrive in ``batch_id`` order; a batch older than one
already loaded is ingested against the current catalog.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.catalog import Catalog
from folio.operators.integrity import audit_delta, require_clean
from folio.operators.quality import completeness, missing_flags, missing_report
from folio.plans.ingest import IngestOptions, ingest, store_delta
from folio.session import broadcast_if_small, limit_broadcasts
from folio.sources.store import layered_catalog, path_exists, write_load

PROGRESS_TABLE = "_loaded_batches"
ROWS_TABLE = "_loaded_rows"


def _loaded(spark: SparkSession, location: str) -> DataFrame:
    path = os.path.join(location, PROGRESS_TABLE)
    schema = T.StructType([T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _refuse_late_rows(again: DataFrame, location: str) -> None:
    """Raise ``ValueError`` when rows of loaded batches weren't among those loaded."""
    batches = [r[0] for r in again.select("batch_id").distinct().collect()]
    if not batches:
        return
    rows = (again.sparkSession.read.schema("batch_id long, seq long")
            .parquet(os.path.join(location, ROWS_TABLE)).filter(F.col("batch_id").isin(batches)))
    late = again.select("batch_id", "seq").subtract(rows).groupBy("batch_id").count()
    found = [f"{r['count']} of batch {r.batch_id}" for r in late.limit(20).collect()]
    if found:
        raise ValueError("rows came after their batch was loaded: " + ", ".join(found))


def ingest_micro_batch(raw: DataFrame, base: Catalog, translations: DataFrame, location: str,
                       options: IngestOptions = IngestOptions()) -> None:
    """Load the raw batches of one micro-batch into the catalog under ``location``."""
    spark = raw.sparkSession
    loaded = _loaded(spark, location)
    _refuse_late_rows(raw.select("batch_id", "seq").join(loaded, "batch_id", "left_semi"), location)
    fresh = raw.join(loaded, "batch_id", "left_anti")
    batches = [r[0] for r in fresh.select("batch_id").distinct().collect()]
    if not batches:
        return
    newest = loaded.agg(F.max("batch_id")).first()[0]
    # In-order batches see the catalog as it stood before them, so a retry recomputes
    # the same rows. A batch older than one already loaded sees the whole catalog but
    # its own load, which a retry rewrites.
    if newest is None or min(batches) > newest:
        state = layered_catalog(spark, base, location, before_batch=min(batches))
    else:
        state = layered_catalog(spark, base, location, skip_load=min(batches))
    delta = store_delta(ingest(fresh, state, translations, options))
    require_clean(audit_delta(state, delta), f"the load of batch {min(batches)}")
    write_load(delta, location, load_id=min(batches))
    fresh.select("batch_id", "seq").write.mode("append").parquet(os.path.join(location, ROWS_TABLE))
    spark.createDataFrame([(b,) for b in batches], "batch_id long").write.mode("append").parquet(
        os.path.join(location, PROGRESS_TABLE))


def start_ingest_stream(spark: SparkSession, source_dir: str, schema: T.StructType, base: Catalog,
                        translations: DataFrame, location: str, checkpoint: str,
                        files_per_trigger: int | None = None, available_now: bool = True,
                        options: IngestOptions = IngestOptions()):
    """Start the ingestion stream; returns the running ``StreamingQuery``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_dir)

    def run(batch: DataFrame, epoch_id: int) -> None:
        # A stream has a session of its own, so the limit holds for its micro-batches only.
        limit_broadcasts(batch.sparkSession)
        ingest_micro_batch(batch, base, translations, location, options)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# Hourly batches grouped by day: the unit the seen-row table is partitioned on.
BATCHES_PER_GROUP = 24


def quality_micro_batch(raw: DataFrame, folder: str, epoch_id: int) -> None:
    """Keep each ``seq`` once and recompute the report rows of the touched batches.

    Copies of a row share ``seq`` and ``batch_id``, so deduplication only
    needs the already seen rows of the touched batches; those sit in the few
    day partitions the micro-batch touches. The report rows go to the
    micro-batch's own partition; a replayed epoch rewrites it.
    """
    spark = raw.sparkSession
    seen_path = os.path.join(folder, "seen")
    report_path = os.path.join(folder, "report")
    group = F.floor(F.col("batch_id") / BATCHES_PER_GROUP).cast("long")
    touched = raw.select("batch_id").distinct().withColumn("batch_group", group)
    # The batches and day groups of one micro-batch: bounded by the files per trigger.
    groups = [r[0] for r in touched.select("batch_group").distinct().collect()]
    if not groups:
        return
    touched_ids = broadcast_if_small(touched.select("batch_id"))

    def seen_rows() -> DataFrame:
        return (spark.read.parquet(seen_path).filter(F.col("batch_group").isin(groups))
                .join(touched_ids, "batch_id", "left_semi"))

    flags = missing_flags(raw).dropDuplicates(["batch_id", "seq"]).withColumn("batch_group", group)
    if path_exists(spark, seen_path):
        flags = flags.join(seen_rows().select("batch_id", "seq"), ["batch_id", "seq"], "left_anti")
    flags.write.mode("append").partitionBy("batch_group").parquet(seen_path)
    report = completeness(missing_report(seen_rows()))
    (report.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(report_path))


def start_quality_stream(spark: SparkSession, source_dir: str, schema: T.StructType, folder: str,
                         checkpoint: str, files_per_trigger: int | None = None,
                         available_now: bool = True):
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_dir)

    def run(batch: DataFrame, epoch_id: int) -> None:
        quality_micro_batch(batch, folder, epoch_id)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The current report: for each batch, the row of the latest micro-batch that touched it."""
    rows = spark.read.parquet(os.path.join(folder, "report"))
    latest = rows.groupBy("batch_id").agg(F.max_by(
        F.struct("rows", "missing_total", "rate", "grade"), F.col("epoch")).alias("r"))
    return latest.select(F.col("batch_id").cast("long"), "r.rows", "r.missing_total", "r.rate",
                         "r.grade")
