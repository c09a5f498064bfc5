"""Plan shape: no row-at-a-time Python, scans read only the columns they need,
and a catalog built by ingestion passes its own audit."""

from __future__ import annotations

import contextlib
import io

import pytest

from folio import jobs
from folio.catalog import SCHEMAS, Catalog, conform, init_catalog
from folio.operators.integrity import catalog_audit
from folio.plans.ingest import ingest

from .conftest import data_dir
from .rows import raw_frame, translations


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [jobs.ingest_batch, jobs.extraction_quality_report,
                                 jobs.column_counts, jobs.dedupe_titles, jobs.normalize_subjects,
                                 jobs.books_by_author, jobs.catalog_audit, jobs.batch_novelty],
                         ids=lambda j: j.__name__)
def test_no_row_at_a_time_python(spark, job):
    plan = formatted_plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [jobs.extraction_quality_report, jobs.column_counts,
                                 jobs.dedupe_titles, jobs.batch_novelty],
                         ids=lambda j: j.__name__)
def test_image_text_never_crosses_a_shuffle(spark, job):
    plan = formatted_plan(job(spark, data_dir("sf0.001")))
    exchanges = [block for block in plan.split("\n\n") if "Exchange" in block.split("\n")[0]]
    assert exchanges
    for block in exchanges:
        assert "image#" not in block


def test_scans_prune_columns(spark):
    plan = formatted_plan(jobs.dedupe_titles(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("image" not in line and "subjects" not in line for line in schemas)


def test_ingested_catalog_passes_its_audit(spark):
    base = init_catalog(spark)
    delta = ingest(raw_frame(spark), base, translations(spark))
    merged = Catalog(**{t: conform(getattr(base, t), t).unionByName(conform(getattr(delta, t), t))
                        for t in SCHEMAS})
    audit = catalog_audit(merged).collect()
    assert [r.passed for r in audit] == [True]


def test_one_batch_scan_pushes_its_filter(spark):
    from folio.sources.tables import read_raw_books
    raw = read_raw_books(spark, data_dir("sf0.001"), [3]).drop("image").select("seq", "title")
    plan = formatted_plan(raw)
    assert "EqualTo(batch_id,3)" in plan or "In(batch_id, [3])" in plan
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("image" not in line for line in schemas)


def test_stored_titles_are_filtered_not_shuffled_for_a_small_batch(spark):
    from pyspark.sql import functions as F

    from folio.operators import cleaning as C
    from folio.session import restrict_to_keys
    from folio.sources.tables import read_catalog, read_raw_books
    root = data_dir("sf0.001")
    raw = read_raw_books(spark, root, [3])
    titles = C.titled(raw).select(C.normalize_title(F.col("title")).alias("title"))
    stored = restrict_to_keys(read_catalog(spark, root).books.select("title"), titles, ["title"])
    plan = formatted_plan(stored)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
