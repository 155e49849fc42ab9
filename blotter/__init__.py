"""blotter: batch and streaming analytics for police incident exports on Apache Spark.

The package turns raw incident records (a Parquet table, or CSV files delivered plain or
zipped) into enriched rows with a parsed and shifted event date, computes the count
reports built on them, and publishes the results as Parquet folders, CSV folders and
catalog tables.  Everything is expressed with the DataFrame API so that Catalyst prunes
columns, pushes filters into the scans and combines aggregates map-side.

Sub-packages:

- ``functions``: column expressions (export time parsing, flag spellings, text forms).
- ``sources``: table readers and the delivered-file ingest (plain and zipped CSV).
- ``operators``: DataFrame -> DataFrame building blocks (enrichment, counts, ranks,
  versions, data-quality checks, sketches, clustering, forecasting).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir, ...)``.
- ``sinks``: Parquet and CSV folders, staged scans and catalog table replacement.
- ``streaming``: Structured Streaming versions of the ingest, merge and count jobs.
- ``cli``: a command line that runs any job (``blotter/__main__.py`` for spark-submit).
"""

__version__ = "0.1.0"
