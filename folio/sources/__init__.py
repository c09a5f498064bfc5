"""Reading and writing tables: Parquet catalog, raw and staged CSV, archives, documents."""
