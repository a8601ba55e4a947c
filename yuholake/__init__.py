"""yuholake: annual-report filing analytics on Apache Spark.

Raw tables (daily listings, filing metadata, entity-attribute-value financial
facts and company register snapshots) go in; a per-company revenue growth mart,
high-growth screens, industry reports and data-quality checks come out.
Every operator is a ``DataFrame -> DataFrame`` function, so batch jobs and
Structured Streaming queries share the same transforms.
"""

__version__ = "0.1.0"
