"""Reading and writing: landing documents, raw JSON lines and the Parquet store."""
