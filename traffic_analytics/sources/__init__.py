"""Reading and writing the tables: declared schemas, partitioned Parquet."""
