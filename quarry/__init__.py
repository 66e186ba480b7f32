"""quarry: a lakehouse of retail and bookstore data on Spark, from landed files to reporting tables."""
