"""Sources: stored tables, message topics (Kafka or envelope Parquet), JSON
array files, JSON read with an inferred schema, and SQL over session views."""
