"""tessera: prepare, featurize and classify labelled images with Spark.

The package turns landed image data (pickled batch files, batch deliveries
held as array rows, PNG uploads) into validated image tables and feature
tables, trains and scores MLlib classifiers on them, and reports model
quality from stored predictions.  Every job takes and returns DataFrames on
the caller's SparkSession; per-image work runs on executors in Arrow batches.

Subpackages:

- ``functions``: column-level image kernels (PNG codec, layout, luma, features).
- ``sources``: readers that turn landed data into typed, validated tables.
- ``operators``: table-level building blocks (featurize, split, metrics, models).
- ``plans``: end-to-end jobs that read a folder of tables and return a result.
- ``streaming``: Structured Streaming versions of the ingest and scoring jobs.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

# Executors may not have this package on their path; ship its functions with
# the tasks that use them.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
