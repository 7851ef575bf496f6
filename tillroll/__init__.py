"""tillroll: retail sales analytics and demand modelling on Spark.

The package turns invoice lines (raw text exports, message topics or stored
tables) into cleaned transactions, sales reports, demand features, trained
regressors and service metrics.  Every operator takes and returns Spark
DataFrames, so the work stays distributed from scan to sink.

Layout:
  functions/  column expressions: exact money, calendar parts, strict parsing
  sources/    table, CSV and message readers and writers
  operators/  DataFrame -> DataFrame operators (cleaning, quality, reports,
              windows, features, modelling, ad-hoc SQL, service metrics)
  streaming/  Structured Streaming jobs over message topics
  plans/      named jobs over a folder of tables, one function per report
"""

__version__ = "0.3.0"
