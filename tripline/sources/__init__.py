"""Readers and writers. Backends are a choice of Spark format: Parquet folders by default, Kafka and Delta
by option when their connectors are on the classpath."""

from tripline.sources.tables import read_table, scratch_dir

__all__ = ["read_table", "scratch_dir"]
