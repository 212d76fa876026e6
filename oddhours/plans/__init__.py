"""Multi-step pipelines composed of operators: ingestion, detection, reporting and incremental loads."""
