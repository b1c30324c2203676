"""spendsight: advertising performance analytics on Spark.

Turns raw daily spend and funnel records into a cleaned, audited star
schema and answers the reporting questions a marketing team asks of it:
profit, return on spend, budget pacing, funnels and trends by campaign,
channel, audience, region, creative and month.

Layout
------
functions/  column expressions (safe ratios, label repairs, calendar keys)
sources/    table schemas, readers, validation, workbook ingestion, star storage
operators/  reusable DataFrame operators (latest version, dense numbering,
            audits, profiles, pre-aggregating rollups)
plans/      the star build and the reports, as DataFrame plans
streaming/  Structured Streaming jobs over arriving activity records
jobs        one function per named job, taking (spark, folder)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
