"""Cross-platform advertising analytics on Spark.

Daily exports from facebook, google and tiktok are loaded into one fact table
(the mart), checked, and rolled up into the campaign, platform, trend, funnel,
efficiency and scenario analyses that a marketing team reads every morning.

Every analysis is a plain ``DataFrame -> DataFrame`` function built from
Spark's own operators, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans the shuffles.
"""

__version__ = "0.1.0"
