"""creditlens: credit-scoring analytics as Spark DataFrame and MLlib jobs.

The package profiles credit tables, rolls loan and payment histories up to one
feature row per client, and tunes, evaluates and explains binary classifiers
against an asymmetric business cost. Every operator takes and returns Spark
DataFrames, so the work runs on the cluster; only bounded summaries (category
vocabularies, p x p matrices, fitted models) reach the Spark driver.

Layout:
    functions/  column-level rules (missing values, ratios, aggregate specs)
    operators/  reusable DataFrame -> DataFrame building blocks
    sources/    reading, validating and writing tables
    plans/      end-to-end jobs that take (spark, data_dir) and return a DataFrame
    streaming/  Structured Streaming versions of the feature and ingest jobs
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send creditlens code to Python workers inside the tasks themselves.

    The pandas-backed steps (SMOTE neighbour search, LIME sampling and fits)
    run package functions on the executors. Registering the package for
    by-value pickling makes those functions travel with each task, so the
    jobs also run where the package is not installed on the executors.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
