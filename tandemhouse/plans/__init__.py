"""Named jobs over a table root.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``profile_feed``, ``fetched_pages``, ``member_versions``,
``login_facts``, ``batch_runs``), plus its own parameters, and returns a
DataFrame. Jobs that write (loads, exports) write under the session's
checkpoint folder.
"""
