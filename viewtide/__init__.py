"""Analytics for video channels on Apache Spark.

``plans`` contains the batch jobs. They read from ``sources``, transform data with ``operators`` and ``models``, which
are built on the column expressions in ``functions``, and write to ``sinks``. ``streaming`` updates tables
incrementally as new files arrive.
"""

__version__ = "0.1.0"
