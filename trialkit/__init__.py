"""trialkit: clinical-trial registry ETL on Spark.

Reads relational registry snapshots and landed XML documents, cleans and
deduplicates them, conforms them into one source-agnostic trial model,
shreds the XML into typed tables, loads incrementally behind a ledger and
reconciles, profiles and exports the results.  Everything is expressed with
DataFrames and Spark SQL so Catalyst plans the work.
"""

__version__ = "0.1.0"
