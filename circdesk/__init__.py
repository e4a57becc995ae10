"""circdesk: a Spark-native warehouse for library hold activity and checkouts.

Dated, pipe-delimited files of finished holds are validated and loaded into a
Parquet table partitioned by batch date, safely and repeatably; raw lines are
archived, old batches purged with a backup, and reports count holds and
checkouts by branch, item type and date range, including the share of
checkouts that start as holds.
"""

__version__ = "0.1.0"
