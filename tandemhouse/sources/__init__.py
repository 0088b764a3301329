"""Reading and writing tables: Parquet tables, CSV feeds and the warehouse."""
