"""tastemap: a Spark-native product recommendation toolkit.

Turns page-view logs and order lines into user-item and item-item ratings,
numbers string keys with dense integer ids, trains alternating-least-squares
factor models, and computes exact top-k recommendations and nearest items.
Every step is a DataFrame-to-DataFrame function that runs on Spark.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
