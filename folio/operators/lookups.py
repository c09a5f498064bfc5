"""Lookup responses and the enrichment joins that fill gaps in extracted pages.

Each per-book service call of a crawler becomes a left equi-join to a table
of fetched responses with one row per query (the latest fetch). JSON is read
with ``from_json`` (bad JSON gives NULL); XML needs a tolerant parser, so the
``isbn`` elements are listed by a small Arrow-batched helper.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions.text import list_literal, strip_ws
from folio.functions.values import FRENCH_ISBN_PREFIXES, is_french_isbn
from folio.operators.cleaning import translation_lookup
from folio.operators.extraction import latest_by
from folio.session import ship_package

# Results asked of the volume search by title, and by translated title.
TITLE_SEARCH_RESULTS = 15
TRANSLATED_SEARCH_RESULTS = 3

VOLUME_SCHEMA = (
    "struct<items: array<struct<volumeInfo: struct<title: string, pageCount: string, "
    "authors: array<string>, categories: array<string>, "
    "industryIdentifiers: array<struct<type: string, identifier: string>>>>>>"
)


def _element_texts(body: str | None, tag: str) -> list[str] | None:
    if body is None:
        return None
    try:
        root = ET.fromstring(body.encode("utf-8"))
    except (ET.ParseError, ValueError):
        return None
    return ["".join(el.itertext()) for el in root.iter(tag)]


@F.pandas_udf(T.ArrayType(T.StringType()))
def isbn_element_texts(bodies: pd.Series) -> pd.Series:
    """Texts of every ``isbn`` element at any depth; NULL when the XML is not well formed."""
    return bodies.map(lambda b: _element_texts(b, "isbn"))


def isbn_query(title: Column) -> Column:
    """The ISBN service query for a title: spaces become ``+``."""
    return F.replace(title, F.lit(" "), F.lit("+"))


def volume_query(title: Column) -> Column:
    return F.concat(F.lit("intitle:"), title)


def isbn_candidates(fetches: DataFrame, prefixes: Sequence[str] = FRENCH_ISBN_PREFIXES
                    ) -> DataFrame:
    """``query, isbn``: the first French ISBN of each query's latest ISBN-service answer."""
    ship_package(fetches.sparkSession)
    latest = latest_by(fetches.filter(F.col("service") == "isbn"), ["query"],
                       ["fetched_at", "fetch_id"], ["status", "body"])
    texts = F.when(F.col("status") == 200, isbn_element_texts(F.col("body")))
    cleaned = F.transform(texts, lambda x: F.regexp_replace(x, "[- ]", ""))
    first = F.try_element_at(F.filter(cleaned, lambda x: is_french_isbn(x, prefixes)), F.lit(1))
    return latest.select("query", first.alias("isbn"))


def _volume_isbn(x: Column) -> Column:
    return (x.startswith("9782") | x.startswith("97910")
            | (x.startswith("2") & (F.length(x) == 10)))


def volume_metadata(fetches: DataFrame) -> DataFrame:
    """Per ``(query, max_results)``: title, page count, French identifier, authors, categories.

    Items are read in order, at most ``max_results``. The title is the first
    item's; the others are the last qualifying value over all items, so they
    may come from different items.
    """
    latest = latest_by(fetches.filter(F.col("service") == "volumes"), ["query", "max_results"],
                       ["fetched_at", "fetch_id"], ["status", "body"])
    doc = F.when(F.col("status") == 200, F.from_json(F.col("body"), VOLUME_SCHEMA))
    items = F.slice(doc.getField("items"), 1, F.coalesce(F.col("max_results"), F.lit(1 << 30)))
    info = F.transform(items, lambda it: it.getField("volumeInfo"))
    has_items = F.coalesce(F.size(items), F.lit(0)) > 0

    def last(arr: Column) -> Column:
        return F.try_element_at(arr, F.lit(-1))

    pages = F.filter(F.transform(info, lambda v: v.getField("pageCount").try_cast("int")),
                     lambda p: p > 5)
    idents = F.flatten(F.array_compact(F.transform(
        info, lambda v: v.getField("industryIdentifiers").getField("identifier"))))
    authors = F.filter(F.transform(info, lambda v: v.getField("authors")),
                       lambda a: F.size(a) > 0)
    categories = F.filter(F.transform(info, lambda v: v.getField("categories")),
                          lambda a: F.size(a) > 0)
    cols = {
        "title": F.try_element_at(info, F.lit(1)).getField("title"),
        "page_count": last(pages),
        "isbn": last(F.filter(idents, lambda x: x.isNotNull() & _volume_isbn(x))),
        "authors": last(authors),
        "categories": last(categories),
    }
    return latest.select("query", "max_results",
                         *[F.when(has_items, c).alias(n) for n, c in cols.items()])


def pending_lookups(fields: DataFrame, isbns: DataFrame, fetches: DataFrame,
                    max_results: int = TITLE_SEARCH_RESULTS) -> DataFrame:
    """Lookups the pages still need that no successful fetch has answered.

    ``fields``: ``page_id, title``; ``isbns``: ``page_id, isbn_10, isbn_13``.
    """
    titled = fields.filter(F.col("title").isNotNull()).join(isbns, "page_id", "left")
    need_isbn = titled.filter(F.col("isbn_10").isNull() & F.col("isbn_13").isNull()).select(
        F.lit("isbn").alias("service"), isbn_query(F.col("title")).alias("query"),
        F.lit(None).cast("int").alias("max_results"))
    need_volume = titled.select(F.lit("volumes").alias("service"),
                                volume_query(F.col("title")).alias("query"),
                                F.lit(max_results).cast("int").alias("max_results"))
    needed = need_isbn.unionByName(need_volume).distinct()
    answered = fetches.filter(F.col("status") == 200).select(
        "service", "query",
        F.when(F.col("service") == "volumes", F.col("max_results")).alias("max_results"))
    return _pending(needed, answered)


def _pending(needed: DataFrame, answered: DataFrame) -> DataFrame:
    """Anti join that treats a missing ``max_results`` as equal to a missing one."""
    cond = ((needed["service"] == answered["service"]) & (needed["query"] == answered["query"])
            & needed["max_results"].eqNullSafe(answered["max_results"]))
    return needed.join(answered, cond, "left_anti")


def _volume_lookup(volumes: DataFrame, results: int, prefix: str) -> DataFrame:
    v = volumes.filter(F.col("max_results") == results)
    return v.select(F.col("query").alias(f"{prefix}_query"),
                    *[F.col(c).alias(f"{prefix}_{c}") for c in
                      ("page_count", "isbn", "authors", "categories")])


def resolve_isbn(fields: DataFrame, isbns: DataFrame, candidates: DataFrame, volumes: DataFrame,
                 translations: DataFrame, route_by_length: bool = False) -> DataFrame:
    """French ISBNs of each titled page, from the page or, failing that, from lookups.

    Order: the ISBN service (by length; any other length fills nothing but
    ends the search), the volume search by title (15 results), then by the
    translated title (3 results). A volume ISBN goes to ``isbn_13`` unless
    ``route_by_length``. ``source`` names where the value came from.
    """
    titled = fields.filter(F.col("title").isNotNull()).select("page_id", "title").join(
        isbns.select("page_id", "isbn_10", "isbn_13"), "page_id", "left")
    tr = translation_lookup(translations)
    titled = titled.join(tr, titled["title"] == tr["source_text"], "left").withColumn(
        "_translated", F.coalesce(F.col("target_text"), F.col("title"))).drop(
        "source_text", "target_text")
    cand = candidates.select(F.col("query").alias("_cq"), F.col("isbn").alias("_cisbn"))
    by_title = _volume_lookup(volumes, TITLE_SEARCH_RESULTS, "_v")
    by_trans = _volume_lookup(volumes, TRANSLATED_SEARCH_RESULTS, "_t")
    j = (titled.join(cand, isbn_query(F.col("title")) == F.col("_cq"), "left")
         .join(by_title, volume_query(F.col("title")) == F.col("_v_query"), "left")
         .join(by_trans, volume_query(F.col("_translated")) == F.col("_t_query"), "left"))
    on_page = F.col("isbn_10").isNotNull() | F.col("isbn_13").isNotNull()
    source = (F.when(on_page, F.lit("page"))
              .when(F.col("_cisbn").isNotNull(), F.lit("isbn_service"))
              .when(F.col("_v_isbn").isNotNull(), F.lit("volumes"))
              .when(F.col("_t_isbn").isNotNull(), F.lit("volumes_translated")))
    found = (F.when(F.col("_source") == "isbn_service", F.col("_cisbn"))
             .when(F.col("_source") == "volumes", F.col("_v_isbn"))
             .when(F.col("_source") == "volumes_translated", F.col("_t_isbn")))
    by_length = (F.col("_source") == "isbn_service") | F.lit(route_by_length)
    isbn_10 = (F.when(F.col("_source") == "page", F.col("isbn_10"))
               .when(by_length & (F.length(found) == 10), found))
    isbn_13 = (F.when(F.col("_source") == "page", F.col("isbn_13"))
               .when(by_length & (F.length(found) == 13), found)
               .when(~by_length, found))
    return j.withColumn("_source", source).select(
        "page_id", isbn_10.alias("isbn_10"), isbn_13.alias("isbn_13"),
        F.col("_source").alias("source"))


def _with_title_search(fields: DataFrame, volumes: DataFrame) -> DataFrame:
    by_title = _volume_lookup(volumes, TITLE_SEARCH_RESULTS, "_v")
    return fields.join(by_title, volume_query(F.col("title")) == F.col("_v_query"), "left")


def fill_author(fields: DataFrame, volumes: DataFrame, first_only: bool = False) -> DataFrame:
    """Author text: the page's when non-empty; for an empty element, the volume search authors.

    The looked-up list is written as list-literal text, or only its first
    author with ``first_only``. An absent element stays missing.
    """
    j = _with_title_search(fields.select("page_id", "title", "author_name"), volumes)
    looked = (F.try_element_at(F.col("_v_authors"), F.lit(1)) if first_only
              else list_literal(F.col("_v_authors")))
    author = (F.when(F.col("author_name").isNull(), F.lit(None).cast("string"))
              .when(F.col("author_name") != "", F.col("author_name"))
              .otherwise(looked))
    source = (F.when(F.col("author_name").isNull(), F.lit(None).cast("string"))
              .when(F.col("author_name") != "", F.lit("page"))
              .when(looked.isNotNull(), F.lit("volumes")))
    return j.select("page_id", author.alias("author_name"), source.alias("source"))


def fill_page_count(fields: DataFrame, volumes: DataFrame) -> DataFrame:
    """A page count above 5 from the page; 5 or less is missing; no integer falls back to lookup."""
    j = _with_title_search(fields.select("page_id", "title", "page_count"), volumes)
    text = strip_ws(F.col("page_count"))
    is_int = text.rlike(r"^[+-]?[0-9]+$")
    value = text.try_cast("int")
    count = (F.when(is_int & (value > 5), value)
             .when(is_int, F.lit(None).cast("int"))
             .otherwise(F.col("_v_page_count")))
    return j.select("page_id", count.alias("page_count"))


def fill_subjects(fields: DataFrame, subjects: DataFrame, volumes: DataFrame) -> DataFrame:
    """The page's subjects when it lists any, else the volume search categories, else NULL."""
    j = _with_title_search(fields.select("page_id", "title").join(subjects, "page_id", "left"),
                           volumes)
    page = F.when(F.size(F.col("subjects")) > 0, F.col("subjects"))
    looked = F.when(F.size(F.col("_v_categories")) > 0, F.col("_v_categories"))
    return j.select("page_id", F.coalesce(page, looked).alias("subjects"))
