"""Named queries over a data directory. Each is a function of `(spark, data_dir)` that returns a DataFrame.

Queries pass the input tables to the library with default settings. Those that run a job use a temporary
warehouse, so no query modifies the data directory or a real warehouse. If a query can be expressed in plain SQL,
the equivalent statement is stored in `sql/` under the same name, and the tests check that the results match.
"""
