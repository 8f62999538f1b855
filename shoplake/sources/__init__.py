"""Reading and writing: landed extracts, typed raw loads, CSV, JDBC and Parquet landing."""
