"""paysentry: payment fraud analytics on Spark.

The package turns a raw instant-payment log, payer profiles and merchant
profiles into a star schema, fraud-rate reports, class-weighted models,
per-payment risk scores with tiers and plain-language reasons, and the
review-workload tables (catch rate, lift, cost-benefit) a fraud team needs.
Every job is a lazy DataFrame plan; only bounded statistics (model terms,
quantile edges, a handful of cutoffs) ever reach the Spark driver.
"""

__version__ = "0.1.0"
