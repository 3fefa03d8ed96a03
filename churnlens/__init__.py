"""churnlens: subscription-billing features and churn risk scoring on Apache Spark.

The package turns raw billing exports (customers, a subscription change log, an
invoice change log and a log of language-model risk replies) into per-subscription
churn features, trains and applies a random-forest churn model, and reports on
billing health.  Everything is expressed with DataFrame, SQL, MLlib and
Structured Streaming APIs so that Catalyst plans the work and it scales out with
the cluster.

Layout:

* ``sources``   - reading and writing tables (Parquet exports, CSV, named tables)
* ``functions`` - column expressions (rounding, banding, reply parsing, hashing)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end batch jobs that read an export folder
* ``streaming`` - Structured Streaming jobs over the change logs
"""

__version__ = "0.1.0"


def _ship_to_executors_by_value() -> None:
    # Functions that run in Python workers (mapInPandas, applyInPandasWithState)
    # are pickled by value, so executors need not have this package installed.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_to_executors_by_value()
