"""spokeflow: a Spark-native bike-rental warehouse.

Raw CSV feeds of stations, bikes, riders and rentals are cleaned, typed and
quality-flagged, kept as Type 2 dimension history, loaded into a rental fact
table and summarised into daily KPI snapshots and report queries.  Every step
is a DataFrame plan; batch-by-batch semantics are expressed with windows and
aggregations over the batch sequence so a whole delivery history is processed
in a few shuffles instead of one Spark job per batch.
"""

__version__ = "0.1.0"
