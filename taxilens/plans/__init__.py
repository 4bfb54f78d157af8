"""Batch jobs that chain the operators: ingest, cleaning, enrichment, loads
and report tables. Each job takes its input paths as arguments and writes
under the session's output root."""
