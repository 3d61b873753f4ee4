"""Input schemas, keyed Parquet tables, and database and Kafka integration jobs."""
