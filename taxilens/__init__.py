"""taxilens: Spark-native preparation and analysis of taxi trip records.

The package turns raw green (CSV-style, text times) and yellow (typed Parquet)
trip records into cleaned, enriched and encoded tables, and answers the
usual questions about fares, tips, tolls, routes and demand.

Layout:
    functions/  Column -> Column helpers (time parsing, calendar, money, labels)
    operators/  DataFrame -> DataFrame building blocks (dedup, repair, impute,
                outliers, encoding, geo lookups, profiling, ranking)
    sources/    readers for the trip tables and the sinks (files, warehouse)
    plans/      the cleaning and loading jobs that chain the operators
    streaming/  Structured Streaming ingest and live counts
    tasks/      named queries, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
