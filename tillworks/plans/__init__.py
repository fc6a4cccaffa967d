"""Named queries: functions that take a Spark session and a directory holding the shop's tables.

Queries that persist data write to a new directory under `spark.checkpoint.dir` and return what they
read back. To choose the output paths, use `tillworks.jobs` or `tillworks.streaming`. Each module
has a companion `*_sql` module with equivalent SQL queries, which the tests run on DuckDB.
"""

# Signing key for the tokens in the sample data. It is public and provides no security.
SAMPLE_SIGNING_KEY = "fixture-key"
