"""folio: a Spark-native engine that builds and queries a book catalog.

Fetched web pages and lookup responses become raw batches; raw batches are
cleaned, keyed and split into book, author, publisher, subject, bridge and
cover tables; audits and catalog queries run on top. Every step is a
DataFrame (or Structured Streaming) job.
"""

from folio.catalog import Catalog, Delta

__all__ = ["Catalog", "Delta"]
