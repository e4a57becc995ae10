"""DataFrame -> DataFrame operators: ingest, reports, extracts, data checks and sketches."""
