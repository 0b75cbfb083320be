"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

They connect the operators and jobs to the tables in `ticketloom.sources.tables`. A query that writes output
uses a new directory under `spark.checkpoint.dir` and returns the data read back from it. A streaming query
reads a table in place of a topic and stops once all available data is processed.

Queries that can be expressed in plain SQL have a `.sql` file of the same name in their package; see `statements`.
"""
