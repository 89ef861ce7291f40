"""kestrel: Spark-native data work around survival and digit classifiers.

The package turns the steps of a small classification workflow into
DataFrame operators and jobs: cleaning passenger tables and deriving
features, repeatable splits and resampling, exact metrics, two-sample
Kolmogorov-Smirnov drift tests, IDX image decoding, forest and logistic
training with MLlib, a Parquet-backed run/version registry, and batch
and streaming scoring.  Every operator takes and returns DataFrames and
leaves planning to Catalyst.
"""

__all__ = ["schemas", "config"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (Pandas UDFs, Arrow
# batch decoders) are pickled by value, so executors need no copy of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
