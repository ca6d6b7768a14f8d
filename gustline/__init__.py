"""gustline: wind-turbine telemetry on Spark.

Readings arrive as CSV text, travel as JSON messages on a topic, land in an
append-only signals table through a checkpointed Structured Streaming ingest,
and feed reports (distinct reading times per day, hourly signal averages,
generation bands, descriptive labels) plus data-quality audits.

Every job is a DataFrame transformation built from Spark's own expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans partial
aggregation; storage formats are parameters, with Spark's file sources and
sinks as the default and Kafka or Delta Lake when their connectors are on the
classpath.
"""

__version__ = "0.1.0"
