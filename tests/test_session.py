"""Which tables are broadcast, on made-up keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from folio.session import materialize, plan_for_memory, restrict_to_keys


def test_a_large_table_in_small_files_is_not_broadcast(spark, capsys):
    plan_for_memory(spark)
    keys = materialize(spark.range(0, 1_000_000, 1, 4))
    spark.range(10_000_000).join(keys, "id").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_many_titles_are_not_broadcast(spark):
    titles = spark.range(150_000).select(F.concat(F.lit("title "), F.col("id")).alias("title"))
    stored = titles.where("length(title) < 12")
    assert restrict_to_keys(stored, titles, ["title"]) is stored
    few = restrict_to_keys(titles, stored, ["title"])
    assert few.count() == stored.count() < titles.count()
