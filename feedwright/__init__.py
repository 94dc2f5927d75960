"""feedwright: product-feed preparation on Spark.

Profiles, selects, filters and standardises merchant product feeds with Spark
DataFrames: column profiles and recommended-field audits, facet discovery and
saved filters, colour summaries, colour-mapping coverage and review, reviewer
edits merged into mappings, raw tab-separated feed ingestion, a current-offer
catalogue, and streaming versions of the per-feed reports.

Every operator is a DataFrame-in, DataFrame-out function built from Spark's own
operators; nothing collects feed rows to the driver.
"""

__version__ = "0.1.0"
