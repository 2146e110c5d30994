"""ledgerhouse: a Spark-native sales warehouse for messy customer transaction files.

Raw CSV deliveries are upserted into a keyed landing table, cleaned into a silver
layer (blank fields, mixed date layouts, amounts written in words, surrogate keys),
projected into a star schema (one fact, four dimensions) and summarised by revenue
marts, with data-quality assertions gating each layer.

Layout:
  functions/  column expressions (cleaning, dates, number words, keys, money, calendar)
  operators/  DataFrame -> DataFrame building blocks (landing, silver, star, quality, ...)
  sources/    CSV, catalog tables and views, JDBC
  plans/      end-to-end jobs and the named reports, each taking (spark, data_dir)
  streaming/  Structured Streaming ingestion
"""

__version__ = "0.1.0"
