"""fraudlane: card-payment risk analytics on Spark.

The package loads card authorizations and profiles, resolves repeated deliveries,
derives fraud features with per-customer windows, queues risky transactions, decides
them with an ordered rule ladder, and writes an audit table and replay-safe action
outboxes.  Playbook signals, monitoring, evaluation and streaming jobs are built on
the same DataFrame functions.
"""

__version__ = "0.1.0"
