"""courtside: a Spark-native warehouse and analytics library for basketball play-by-play data.

Raw feed tables (game-log responses, fetched game documents, landed actions, the roster,
player profiles and team details) go in; a star schema of one action fact and its
dimensions, ingestion bookkeeping and analyses come out.  Every job is a plain
DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
