"""shopmetrics: online-store analytics on Spark.

Experiment results (conversion, lift, two-proportion z-test), conversion
funnels overall and by segment, acquisition cost, revenue and profit per
marketing channel, and the jobs that load, check and enrich the store tables.

Every analysis is a function from DataFrames to a DataFrame written with
built-in Spark expressions, so the same plan runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
