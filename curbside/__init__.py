"""Analytics for taxi and ride-hail trip records on Apache Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame transformations),
``sources`` (readers and writers), ``streaming`` (message consumers) and ``plans`` (runnable jobs).
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
