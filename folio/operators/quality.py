"""Per-batch reports on raw batches: value counts, missing values, completeness, novelty.

Each report is one grouped aggregate (partial aggregation before the shuffle),
so a batch holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import SENTINEL

COUNTED_FIELDS = ["title", "rating", "page_count", "pub_date", "isbn_10", "isbn_13",
                  "isbn_default", "subjects", "publisher_name", "author_name", "image"]

# report column -> raw field checked for a missing value
MISSING_FIELDS = [("missing_title", "title"), ("missing_rating", "rating"),
                  ("missing_author", "author_name"), ("missing_date", "pub_date"),
                  ("missing_publisher", "publisher_name"), ("missing_pages", "page_count"),
                  ("missing_subjects", "subjects"), ("missing_image", "image")]

# Completeness grades: the lowest rate (percent) for each grade, best first.
GRADES = [(92.0, "excellent"), (86.0, "good"), (78.0, "weak")]
LOWEST_GRADE = "poor"


MISSING_FLAGS = [name for name, _ in MISSING_FIELDS] + ["missing_isbn"]


def present_flags(raw: DataFrame) -> DataFrame:
    """``batch_id, seq`` and, per counted field, whether it holds a value (sentinels count).

    Narrow rows: deduplicating these instead of whole raw rows keeps the large
    image text out of the shuffle.
    """
    return raw.select("batch_id", "seq", *[F.col(c).isNotNull().alias(c) for c in COUNTED_FIELDS])


def column_counts(flags: DataFrame) -> DataFrame:
    """Per batch, the number of values collected for eleven fields, from ``present_flags``."""
    return flags.groupBy("batch_id").agg(
        *[F.count_if(F.col(c)).cast("long").alias(c) for c in COUNTED_FIELDS])


def _missing(col: str) -> Column:
    return F.col(col).isNull() | (F.col(col) == SENTINEL)


def missing_flags(raw: DataFrame) -> DataFrame:
    """``batch_id, seq`` and one flag per missing-value test (ISBN: all three missing)."""
    isbn_missing = _missing("isbn_10") & _missing("isbn_13") & _missing("isbn_default")
    return raw.select("batch_id", "seq",
                      *[_missing(src).alias(name) for name, src in MISSING_FIELDS],
                      isbn_missing.alias("missing_isbn"))


def missing_report(flags: DataFrame) -> DataFrame:
    """Per batch, from ``missing_flags``: rows, nine missing counts and their total."""
    aggs = [F.count(F.lit(1)).cast("long").alias("rows")]
    aggs += [F.count_if(F.col(name)).cast("long").alias(name) for name in MISSING_FLAGS]
    report = flags.groupBy("batch_id").agg(*aggs)
    total = None
    for name in MISSING_FLAGS:
        total = F.col(name) if total is None else total + F.col(name)
    return report.withColumn("missing_total", total.cast("long"))


def grade(rate: Column) -> Column:
    out = None
    for threshold, name in GRADES:
        cond = rate >= threshold
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return F.when(rate.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(LOWEST_GRADE))


def completeness(report: DataFrame) -> DataFrame:
    """Add ``rate`` = share of the nine fields present, in percent, and its ``grade``.

    A batch with no rows has NULL rate and grade.
    """
    cells = F.col("rows") * 9
    rate = F.try_divide((cells - F.col("missing_total")) * 100.0, cells.cast("double"))
    rate = F.when(F.col("rows") > 0, rate).cast("double")
    return report.withColumn("rate", rate).withColumn("grade", grade(F.col("rate")))


def extraction_quality_report(raw: DataFrame) -> DataFrame:
    """Missing counts and completeness grade per batch, rows sharing a ``seq`` counted once.

    Copies of a row are whole copies, so their flags agree; the flags are
    computed first and only they cross the deduplicating shuffle.
    """
    return completeness(missing_report(missing_flags(raw).dropDuplicates(["seq"])))


def batch_novelty(raw: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Per batch: rows read, new books, and whether the batch adds nothing."""
    extracted = raw.groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias("extracted"))
    out = extracted.join(new_counts, "batch_id", "left").withColumn(
        "new_books", F.coalesce(F.col("new_books"), F.lit(0)).cast("long"))
    return out.select("batch_id", "extracted", "new_books", (F.col("new_books") == 0).alias("empty"))


# An alarm needs a share of missing values that is higher than usual by ALARM_MARGIN and
# by ALARM_SPREADS times the usual distance, in a week of at least ALARM_BATCHES batches.
ALARM_HOURS = 168
ALARM_BATCHES = 24
ALARM_MARGIN = 0.2
ALARM_SPREADS = 5


def median(values: Column) -> Column:
    """The middle of an array of numbers; of an even number, the mean of the middle two."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int"))
            + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def quality_alarms(raw: DataFrame) -> DataFrame:
    """Fields missing from a batch far more often than in the week before.

    ``batch_id, field, share, usual, highest``: the share of rows without the
    field, the median of that share over the 168 hours before, and the
    highest share that raises no alarm. Medians keep a single bad hour from
    hiding the next one. Only one row for each hour and field is sorted by time.
    """
    report = missing_report(missing_flags(raw).dropDuplicates(["seq"]))
    names = [name.removeprefix("missing_") for name in MISSING_FLAGS]
    shares = report.select("batch_id", F.explode(F.array(*(
        F.struct(F.lit(name).alias("field"), (F.col(flag) / F.col("rows")).alias("share"))
        for name, flag in zip(names, MISSING_FLAGS)))).alias("f")).select("batch_id", "f.*")
    week = Window.partitionBy("field").orderBy("batch_id").rangeBetween(-ALARM_HOURS, -1)
    usual = F.col("usual")
    distance = median(F.transform("before", lambda share: F.abs(share - usual)))
    alarms = (shares.withColumn("before", F.collect_list("share").over(week))
              .where(F.size("before") >= ALARM_BATCHES)
              .withColumn("usual", median(F.col("before")))
              .withColumn("highest", usual + F.greatest(F.lit(ALARM_MARGIN),
                                                        ALARM_SPREADS * distance)))
    return alarms.where(F.round("share", 6) > F.round("highest", 6)).select(
        "batch_id", "field", "share", "usual", "highest")
