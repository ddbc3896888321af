"""footfall: user-behaviour analytics on Spark.

Raw web-tracker logs become typed, enriched and sessionized hits and daily fact
tables; access-log streams become live per-address sessions and tick metrics; an
operational ratings database becomes an incrementally loaded warehouse with its
analyses; and play counts and ratings train collaborative-filtering recommenders.

Operators are `DataFrame -> DataFrame` functions built from Spark SQL expressions,
windows, joins and aggregations; whole jobs live in `footfall.plans`.
"""

__version__ = "0.1.0"
