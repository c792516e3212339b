"""cardwatch: incremental loading of a card-fraud warehouse and its daily fraud report, on Spark.

The package turns a bank's source tables and daily file feeds into append-only facts and type-2
history dimensions with soft deletes, and reports transactions made with a blacklisted or expired
passport, on an expired contract, or in two cities within an hour.

Layout:
  functions/  column expressions (parsing, names, keys, time arithmetic)
  sources/    readers for tables, CSV files and workbooks; sinks and the landing-zone check
  operators/  DataFrame -> DataFrame building blocks (incremental extract, facts, SCD2, joins, rules)
  plans/      the jobs that compose them over a folder of tables (daily load, report, backfill)
  streaming/  Structured Streaming forms of the file ingest and the city-change alert
"""

__version__ = "0.1.0"
