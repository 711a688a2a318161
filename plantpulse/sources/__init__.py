"""Reading landed and stored tables: Parquet files, streams, JDBC and CSV."""
