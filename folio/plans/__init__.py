"""Multi-step jobs: ingestion, extraction, backfill and the hourly refresh."""
