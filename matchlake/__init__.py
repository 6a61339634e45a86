"""matchlake: football event analytics on Spark.

Flattens nested match, lineup and event records into a star schema, builds
player, team, season and passing-network marts, checks data quality,
clusters team-seasons by playing style and finds tactically similar managers,
all as DataFrame functions that run on a Spark cluster.
"""

__version__ = "0.1.0"
