"""claimlake: a Spark-native medallion pipeline for medical-claims feeds.

Raw batches of claims, patients and providers are profiled, copied to a
traceable Bronze layer, cleaned into Silver (deduplicated, normalized,
quarantined, imputed, reference-checked) and aggregated into Gold cost and
utilization tables, high-cost cohort studies and report queries.  Every step
is a DataFrame function built from Spark's own expressions, so Catalyst plans
the whole chain and the work spreads over the cluster.
"""

__version__ = "0.1.0"
