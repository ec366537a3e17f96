"""Land taxi-trip exports and messages in a lakehouse and query them with Spark.

Subpackages:
    functions  column expressions (number reading, keys, stamps, CSV cells, JSON checks)
    sources    readers and writers: export lines, topics, the raw table, CSV folders
    operators  DataFrame-to-DataFrame steps: landing, typing, the cleaned trip table
    streaming  Structured Streaming jobs over a topic
    plans      runnable jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
