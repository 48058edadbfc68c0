"""merchwatch: early-warning analytics for small merchants on Spark.

The library turns monthly card-sales feeds into a merchant-by-month panel,
derives time-series and customer-mix features with window functions, assigns
four alert levels (scorecards or boosted trees) and produces reports,
evaluations and commentary inputs as ordinary Spark DataFrames.

Layout:
    sources    declared schemas, readers and CSV report writing
    functions  column expressions (band decoding, share parsing, calendar, mix)
    operators  DataFrame -> DataFrame building blocks (dedup, panel, windows,
               scoring, reports, models, metrics, commentary, quality)
    plans      end-to-end jobs taking (spark, data_dir)
    streaming  Structured Streaming versions of the ingest and alert jobs
"""

__version__ = "0.1.0"
