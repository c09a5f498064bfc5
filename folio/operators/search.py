"""Words of the stored catalog: a search over books, and members whose names nearly agree.

Words are runs of letters and digits without accents and case. Books and links
stored twice count once; NULL names have no words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.catalog import DIMENSIONS, UNKNOWN_ID, Catalog
from folio.functions.text import transliterate
from folio.operators.components import connected_components
from folio.operators.upkeep import stored_links
from folio.session import materialize, scratch_path

# Folders of the word index; a search reads those of its words.
INDEX_PARTS = 32

# Shorter words are too easily mistaken for each other to have typos.
TYPO_LETTERS = 5


def words_of(text: Column) -> Column:
    """All words of a text in order, in lower case."""
    return F.regexp_extract_all(F.lower(transliterate(text)), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))


def _index_part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_PARTS)).cast("int")


def write_word_index(catalog: Catalog, path: str) -> DataFrame:
    """Write and return ``word, book_id, book_words, weight, part``.

    A book has the words of its title and of all members linked to it, the
    unknown ones excepted. ``book_words`` counts its different words, ``weight``
    is the logarithm of all books over the books that have the word.
    """
    # Each name is cut into words once, not for every book that it is linked to.
    texts = [catalog.books.select("book_id", words_of(F.col("title")).alias("words"))]
    for dim, (id_col, name_col, _) in DIMENSIONS.items():
        names = getattr(catalog, dim).where(F.col(id_col) != UNKNOWN_ID).select(
            id_col, words_of(F.col(name_col)).alias("words"))
        texts.append(stored_links(catalog, dim).join(names, id_col).select("book_id", "words"))
    words = materialize(reduce(DataFrame.union, texts).select(
        "book_id", F.explode("words").alias("word")).distinct(), "words")
    sizes = words.groupBy("book_id").agg(F.count(F.lit(1)).alias("book_words"))
    total = catalog.books.select("book_id").distinct().count()
    weights = words.groupBy("word").agg(F.log(F.lit(total) / F.count(F.lit(1))).alias("weight"))
    index = (words.join(sizes, "book_id").join(weights, "word")
             .select("word", "book_id", "book_words", "weight", _index_part(F.col("word"))
                     .alias("part")))
    # Words are spread over several files of a part, so a frequent one makes no large task.
    index.repartition("part", F.pmod(F.xxhash64("book_id"), F.lit(8))).write.partitionBy(
        "part").parquet(path)
    return catalog.books.sparkSession.read.schema(index.schema).parquet(path)


def search_index(index: DataFrame, searches: DataFrame, top: int = 10) -> DataFrame:
    """``search, rank, book_id, score``: the books that share the rarest words with each search.

    ``searches`` has a column ``search``; repeated and NULL searches are left
    out. The score sums the weights of the different shared words. Of equal
    scores, the book with fewer words comes first, then the lower id.
    """
    spark = index.sparkSession
    # Scores are summed by number: far more rows than searches, and texts are slow to group by.
    named = materialize(searches.select("search").where("search is not null").distinct()
                        .withColumn("number", F.monotonically_increasing_id()), "searches")
    asked = (named.select("number", F.explode(F.array_distinct(words_of(F.col("search"))))
                          .alias("word")).withColumn("part", _index_part(F.col("word"))))
    # A search shares a word with a good part of all books. With the words of a book in one place,
    # they are scored there, and only the best of each part are shuffled by search. Without
    # a number of parts, those of a small index would be merged, however much they match.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scored = (index.repartition(parts, "book_id").join(asked, ["part", "word"])
              .groupBy("number", "book_id", "book_words")
              .agg(F.round(F.sum("weight"), 6).alias("score")))
    best = Window.partitionBy("number").orderBy(F.desc("score"), "book_words", "book_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(named, "number").select("search", "rank", "book_id", "score"))


def search_books(catalog: Catalog, searches: DataFrame, top: int = 10) -> DataFrame:
    """Write the index of the catalog's words and answer all searches from it."""
    path = scratch_path(catalog.books.sparkSession, "word-index")
    return search_index(write_word_index(catalog, path), searches, top)


def _spelling(words: Column) -> Column:
    """One short value for the same words in any order."""
    return F.md5(F.array_join(F.array_sort(words), " ").cast("binary"))


def matching_names(names: DataFrame) -> DataFrame:
    """Pairs ``member_id``, ``other`` that connect all members of ``names`` with matching names.

    Names match with the same words in any order, or after one typo: a letter
    more, less or another one in a word of ``TYPO_LETTERS`` or more. Instead of
    comparing names, each one is listed under its spellings with a letter left
    out or left open, and members meet where spellings are equal.
    """
    named = names.select("member_id", words_of(F.col("name")).alias("words")).where(
        F.size("words") > 0)
    exact = named.select("member_id", _spelling(F.col("words")).alias("key"))
    first = exact.groupBy("key").agg(F.min("member_id").alias("other"))
    letter = F.substr("word", F.col("place"), F.lit(1))
    before = F.substr("word", F.lit(1), F.col("place") - 1)
    after = F.substr("word", F.col("place") + 1)
    others = F.concat(F.slice("words", F.lit(1), F.col("at")),
                      F.slice("words", F.col("at") + 2, F.size("words")))
    typos = (named.select("member_id", "words", F.posexplode("words").alias("at", "word"))
             .where(F.length("word") >= TYPO_LETTERS)
             .select("*", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("place"))
             .where(letter.rlike(r"\p{L}")))
    shorter = typos.where(F.length("word") > TYPO_LETTERS).select(
        "member_id", _spelling(F.concat(others, F.array(F.concat(before, after)))).alias("key"))
    opened = typos.select("member_id", _spelling(
        F.concat(others, F.array(F.concat(before, F.lit("*"), after)))).alias("key"))
    alike = opened.groupBy("key").agg(F.min("member_id").alias("other"),
                                      F.max("member_id").alias("last")).where("other < last")
    # Spark takes the spellings for as few as the names, and would broadcast them.
    return (exact.union(shorter).join(first.hint("merge"), "key").select("member_id", "other")
            .union(opened.join(alike.hint("merge"), "key").select("member_id", "other"))
            .where("member_id != other").distinct())


def propose_merges(catalog: Catalog) -> DataFrame:
    """Members to merge for an editor: ``dimension, member_id, kept_id, member_name, kept_name``.

    Members belong together if a chain of matching names connects them; the
    lowest id is kept. Of a member stored under two names the lesser is shown.
    """
    parts = []
    for dim, (id_col, name_col, _) in DIMENSIONS.items():
        names = getattr(catalog, dim).select(F.col(id_col).alias("member_id"),
                                             F.col(name_col).alias("name"))
        groups = connected_components(matching_names(names), "member_id", "other")
        shown = names.groupBy("member_id").agg(F.min("name").alias("member_name"))
        kept = shown.select(F.col("member_id").alias("kept_id"),
                            F.col("member_name").alias("kept_name"))
        parts.append(groups.where("node != component")
                     .select(F.lit(dim).alias("dimension"), F.col("node").alias("member_id"),
                             F.col("component").alias("kept_id"))
                     .join(shown, "member_id").join(kept, "kept_id")
                     .select("dimension", "member_id", "kept_id", "member_name", "kept_name"))
    return reduce(DataFrame.unionByName, parts)
