"""Spark-native analytics for rare-event prediction on gridded atmospheric data.

The package turns hourly vertical profiles, surface fields and lightning observations into
feature tables, derives pressures and heights, builds labels and splits, trains and applies
classifiers across a cluster, verifies their scores, and summarises feature attributions.

Layout:

* ``fulgur.sources``   readers and writers of the Parquet tables
* ``fulgur.functions`` column expressions (calendar, regions, scores, profiles)
* ``fulgur.operators`` DataFrame -> DataFrame operators
* ``fulgur.models``    distributed training, scoring and attribution
* ``fulgur.plans``     the named jobs, each a function ``(spark, data_dir) -> DataFrame``
* ``fulgur.streaming`` incremental ingest with Structured Streaming
"""

__version__ = "0.3.0"
