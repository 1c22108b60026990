"""podium: grouped athlete statistics on Spark, in batch and as a stream.

The library turns a fact table of event results and a dimension of athlete
attributes into mean height and weight per sport, medal, sex and country.
The batch side moves landed CSV files through bronze, silver and gold Parquet
layers; the streaming side decodes JSON messages from a topic, joins them to a
validated dimension and keeps running means that it sends to a topic and a
table.  Every operator is a function from DataFrame to DataFrame, so the same
transform serves a bounded table and an unbounded stream.
"""

from podium.spec import BATCH_SPEC, STREAM_SPEC, GroupKey, MeansSpec

__all__ = ["BATCH_SPEC", "STREAM_SPEC", "GroupKey", "MeansSpec"]
