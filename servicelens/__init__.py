"""servicelens: Spark jobs for yearly service-performance reporting.

The package turns yearly service and service-standard reports from many
organisations, filed in two layouts over the years, into one harmonised
table, and builds from it scorecards, channel breakdowns, rankings,
spending timelines, data-quality issue reports and snapshot diffs.

Every job is a lazy ``DataFrame -> DataFrame`` plan built from native Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and picks join strategies; nothing is collected to the driver.
"""

__version__ = "0.1.0"
