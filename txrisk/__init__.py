"""Transaction-risk analytics on Spark.

Clean raw purchases, geolocate their IP addresses, derive behavioural
features, profile and rebalance labelled rows, train and tune MLlib
classifiers, pick decision thresholds by metric or business cost, rank
and promote models, and explain tree-ensemble scores per row.

Every operator takes and returns a ``DataFrame``; jobs in ``txrisk.plans``
read tables from a folder and compose the operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
