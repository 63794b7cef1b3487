"""farebox: trip-record warehousing and reporting on Spark.

Monthly trip files become typed raw tables, load idempotently and incrementally,
are conformed and deduplicated into a star schema, checked for quality, and
summarised into hourly, daily and monthly revenue reports.  Every job is a
DataFrame plan that Catalyst optimises; tables live in the cluster's shared
storage.

Layout:
    sources/    readers: typed CSV, Parquet, landed monthly files, JSON documents
    sinks/      writers: datasets, partitioned/clustered tables, JDBC, per-source
    functions/  column expressions: fingerprints, lenient casts, durations, codes
    operators/  reusable table operators: conform, dedup, lookups, merges, checks
    plans/      the taxi-domain jobs, one function per job taking (spark, tables_dir)
    streaming/  file-arrival ingestion and continuously maintained reports
"""

__version__ = "0.1.0"
