"""Account-linking funnel analytics on Spark.

The library turns three event tables (connection attempts, credential
creations and credential drops) into a connection fact table and the
reports built on it, and repairs raw tab-packed exports of those events.
Every step is a DataFrame transformation, so Catalyst plans and
distributes the whole job.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
