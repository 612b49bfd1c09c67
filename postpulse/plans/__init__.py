"""Queries over a folder of stored tables: each function takes ``(spark, base_dir)``,
reads the tables it needs and returns a DataFrame planned by Catalyst."""
