"""Streaming ingestion: equal to batch ingestion, and a failure between table writes
followed by a restart gives the same catalog as a clean run. Rows are made up (tests/rows.py)."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from folio.catalog import SCHEMAS
from folio.operators.integrity import audit_delta
from folio.plans.ingest import ingest
from folio.session import BROADCAST_BYTES
from folio.sources import store
from folio.sources.store import LOAD_ORDER, read_appended
from folio.streaming import ingest_stream as S

from .rows import raw_frame, stored_catalog, translations


def batch_files(spark, folder):
    """One file per raw batch, written oldest first so modification times follow batch order."""
    raw = raw_frame(spark)
    for b in sorted(r[0] for r in raw.select("batch_id").distinct().collect()):
        raw.filter(F.col("batch_id") == b).coalesce(1).write.mode("append").partitionBy(
            "batch_id").parquet(folder)
        time.sleep(1.1)
    return raw.schema


def catalog_rows(spark, location):
    out = {}
    for table in LOAD_ORDER:
        cols = [f.name for f in SCHEMAS[table].fields] + ["batch_id"]
        out[table] = sorted(map(tuple, read_appended(spark, location, table).select(*cols).collect()))
    return out


def run(spark, src, schema, location, checkpoint):
    query = S.start_ingest_stream(spark, src, schema, stored_catalog(spark), translations(spark),
                                  location, checkpoint, files_per_trigger=1)
    query.awaitTermination()


def test_stream_restart_after_partial_load(spark, scratch, monkeypatch):
    src = os.path.join(scratch, "files")
    schema = batch_files(spark, src)
    clean = os.path.join(scratch, "clean")
    run(spark, src, schema, clean, os.path.join(scratch, "ckpt-clean"))

    real_write = store.write_load
    state = {"failed": False}

    def write_then_fail(delta, location, load_id):
        if load_id == 11 and not state["failed"]:
            state["failed"] = True
            # books and authors reach storage, then the job dies before the other tables
            empty = {t: getattr(delta, t).limit(0) for t in LOAD_ORDER if t not in ("books", "authors")}
            real_write(delta.with_tables(**empty), location, load_id)
            raise RuntimeError("made-up failure between table writes")
        real_write(delta, location, load_id)

    monkeypatch.setattr(S, "write_load", write_then_fail)
    broken = os.path.join(scratch, "broken")
    checkpoint = os.path.join(scratch, "ckpt-broken")
    with pytest.raises(Exception):
        run(spark, src, schema, broken, checkpoint)
    assert state["failed"]
    run(spark, src, schema, broken, checkpoint)  # restart from the checkpoint
    assert catalog_rows(spark, broken) == catalog_rows(spark, clean)

    # the same batch file delivered again adds nothing
    raw = raw_frame(spark)
    raw.filter(F.col("batch_id") == 10).coalesce(1).write.mode("append").partitionBy(
        "batch_id").parquet(src)
    run(spark, src, schema, broken, checkpoint)
    assert catalog_rows(spark, broken) == catalog_rows(spark, clean)

    # and the stream equals one set-based ingestion of all batches
    want = ingest(raw, stored_catalog(spark), translations(spark)).books
    cols = [f.name for f in SCHEMAS["books"].fields] + ["batch_id"]
    assert catalog_rows(spark, clean)["books"] == sorted(map(tuple, want.select(*cols).collect()))


def test_rows_after_their_batch_stop_the_stream(spark, scratch):
    raw, base, tr = raw_frame(spark), stored_catalog(spark), translations(spark)
    batch = raw.filter(F.col("batch_id") == 11)
    S.ingest_micro_batch(batch.filter("seq != 10"), base, tr, scratch)
    before = catalog_rows(spark, scratch)
    S.ingest_micro_batch(batch.filter("seq != 10"), base, tr, scratch)  # delivered twice
    with pytest.raises(ValueError, match="1 of batch 11"):
        S.ingest_micro_batch(batch, base, tr, scratch)
    assert catalog_rows(spark, scratch) == before


def test_stream_refuses_a_delta_that_fails_its_audit(spark, scratch, monkeypatch):
    def with_repeated_member(*args):
        delta = ingest(*args)
        return delta.with_tables(authors=delta.authors.union(delta.authors))

    monkeypatch.setattr(S, "ingest", with_repeated_member)
    raw = raw_frame(spark).filter(F.col("batch_id") == 11)
    with pytest.raises(ValueError, match="authors: duplicate_key"):
        S.ingest_micro_batch(raw, stored_catalog(spark), translations(spark), scratch)
    assert not os.listdir(scratch)


def test_a_micro_batch_joins_its_delta_once_and_broadcasts_little(spark, scratch, monkeypatch, capsys):
    plans, limits = [], []

    def audit(state, delta):
        for table in LOAD_ORDER[:-1]:
            getattr(delta, table).explain()
            plans.append(capsys.readouterr().out)
        limits.append(delta.books.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold"))
        return audit_delta(state, delta)

    monkeypatch.setattr(S, "audit_delta", audit)
    raw = raw_frame(spark).filter(F.col("batch_id") == 11)
    src = os.path.join(scratch, "files")
    raw.coalesce(1).write.parquet(src)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    run(spark, src, raw.schema, os.path.join(scratch, "catalog"), os.path.join(scratch, "ckpt"))
    assert plans and not any("Join" in plan or "Exchange" in plan for plan in plans)
    assert set(limits) == {str(BROADCAST_BYTES)}
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
