"""Built-in queries. Each takes a SparkSession and a data directory, reads its tables in full and returns a DataFrame."""
