"""starloom: a Spark-native sales and web-traffic warehouse.

The package turns order-system extracts, a marketing-lead sheet and rotated
web-server access logs into a star schema (calendar, companies, customers,
products, leads; order-line and daily web-visit facts) and answers reporting,
audit and data-quality questions over it.  Every transformation is a function
from DataFrames to a DataFrame, planned by Catalyst and run by Spark.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
