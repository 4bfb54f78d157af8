"""Named queries. Each is a function of (spark, data_dir) that reads the
tables in `data_dir` and returns a DataFrame; jobs that write put their
outputs under the session's output root. Where a query's result can be
stated in SQL, the module holds that SQL as a constant `<NAME>_SQL` (DuckDB
dialect, over views named after the tables) for cross-checking."""
