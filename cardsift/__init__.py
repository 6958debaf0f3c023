"""Card-fraud analytics on Apache Spark.

Package layers, each depending on those listed before it:

* ``functions``: column expressions.
* ``sources``: reading and writing tables, CSV files and databases.
* ``operators``: ``DataFrame`` transformations for cleaning, features, reports and metrics.
* ``modelling``: training sets, classifiers and persisted models.
* ``jobs`` and ``streaming``: schedulable batch, incremental and streaming jobs.
* ``plans``: named queries over a folder of input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy routines that run inside tasks by value, so that this package does not
# need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
