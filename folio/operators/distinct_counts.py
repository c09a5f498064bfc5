"""Different titles and authors over any range of days, from one small summary per batch.

A summary holds sketches that can be merged, so a title scraped on several days
counts once and no raw row is read again. Counts are off by about 1 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import normalize_title, nullify, strip_ws, transliterate
from folio.operators.cleaning import untitled_reason

# Sketches of 2**14 registers have a standard error of 0.8 %.
SKETCH_BITS = 14


def summarize_batches(raw: DataFrame) -> DataFrame:
    """``batch_id`` with sketches of its ``titles`` and ``authors``; missing values don't count."""
    title = F.when(untitled_reason(F.col("title")).isNull(), normalize_title(F.col("title")))
    author = nullify(strip_ws(transliterate(F.col("author_name"))))
    return (raw.where("batch_id is not null")
            .select("batch_id", title.alias("title"), author.alias("author"))
            .groupBy("batch_id").agg(F.hll_sketch_agg("title", SKETCH_BITS).alias("titles"),
                                     F.hll_sketch_agg("author", SKETCH_BITS).alias("authors")))


def counts_by_range(summaries: DataFrame) -> DataFrame:
    """``first_day, last_day, titles, authors`` for all ranges between days with a batch."""
    days = summaries.groupBy(F.floor(F.col("batch_id") / 24).alias("last_day")).agg(
        F.hll_union_agg("titles").alias("titles"), F.hll_union_agg("authors").alias("authors"))
    # A range grows day by day, so each day is merged once into every range that has it.
    firsts = days.select(F.col("last_day").alias("first_day"))
    grown = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.join(firsts, F.col("first_day") <= F.col("last_day")).select(
        "first_day", "last_day",
        *(F.hll_sketch_estimate(F.hll_union_agg(c).over(grown)).alias(c)
          for c in ("titles", "authors")))
