"""Runnable jobs. Each public job is a function of ``(spark, data_dir)`` that reads the input tables
(``<data_dir>/<table>.parquet``) and returns its result as a DataFrame. Jobs that write tables, topics or
checkpoints put them in a fresh folder under the session's shared checkpoint folder."""
