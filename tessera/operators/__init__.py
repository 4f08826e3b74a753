"""DataFrame -> DataFrame operators: ingest, layout, diff, versions, sketches."""
