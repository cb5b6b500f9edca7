"""orchard: batch, streaming, graph, text and machine-learning jobs written on Spark DataFrames.

Modules:
  session     building a SparkSession with sane defaults and a shared checkpoint folder
  tables      reading named Parquet tables from a folder
  functions   reusable column expressions (money, status codes, dates, text)
  operators   DataFrame-to-DataFrame building blocks (exact positions, joins, graphs, statistics)
  sources     parsers and readers/writers for raw inputs (web logs, trade lines, bike trips, files)
  streaming   Structured Streaming jobs over file sources
  plans       the named jobs, each a function of (spark, data_dir) returning a DataFrame
"""
