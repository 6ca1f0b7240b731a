"""clickweave: user-behaviour event analytics on Apache Spark.

Batch and Structured Streaming jobs over shop, web-log, login, ad-click,
promotion, order and payment feeds: windowed traffic and marketing counts,
top-N rankings, unique visitors, click-fraud capping, login-failure and
order-timeout detection, payment reconciliation, lookup enrichment and
late-data handling.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans the shuffles.
"""

__version__ = "0.1.0"
