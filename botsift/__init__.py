"""botsift: Spark-native sentiment analysis of social posts with bot exclusion.

Layers:

* ``botsift.functions`` -- Column expressions (text patterns, features, rules, softmax).
* ``botsift.sources``   -- table readers, the post schema, the JSON feed parser.
* ``botsift.operators`` -- DataFrame -> DataFrame operators, chained with ``df.transform``.
* ``botsift.plans``     -- jobs of ``(spark, data_dir)`` that read the stored tables.
* ``botsift.streaming`` -- Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"


def _pickle_library_by_value() -> None:
    """Ship this library's functions to Python workers by value.

    Pandas UDFs and stateful streaming functions defined here then run on
    executors that do not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_library_by_value()
