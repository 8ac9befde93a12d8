"""statline: Spark-native analytics for metrics captured as daily snapshots.

The library turns landed stat pages and delivered observations into a star
schema of daily hero rates, and answers ranking, comparison, distribution,
trend and forecast questions over it. Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans whole reports end to end.
"""

from statline.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
