"""paysift: card-payment analytics as composable Spark DataFrame jobs.

The package reads raw transaction feeds (a named-column table or raw CSV text
lines), cleans money text and payment-channel labels, and builds the spend,
channel, city-statistics and merchant-category reports, plus versioning,
ingest, streaming, sketch and model jobs over the same feed.

Layout:
    functions/  column-level rules (trimming, money, channel labels, keys)
    sources/    readers for tables, raw text lines and CSV
    sinks/      report writers, committed snapshots, batch tables
    operators/  DataFrame -> DataFrame building blocks
    plans/      complete jobs taking (spark, data_dir)
    streaming/  Structured Streaming jobs
    cli.py      one saved report from raw CSV files: python -m paysift.cli --help
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
