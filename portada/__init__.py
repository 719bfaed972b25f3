"""portada: front-page headline analytics on Apache Spark.

The package turns stored newspaper front pages into a catalogued, partitioned headline table and
trains a TF-IDF / logistic-regression classifier that predicts a headline's category.  Everything is
expressed as DataFrame transformations so Spark plans, partitions and shuffles the work:

* ``functions``  Column expressions (key parsing, decoding, cleaning, link completion).
* ``operators``  DataFrame -> DataFrame steps (current pages, HTML article extraction, fetch
  outcomes, training rows, text features, classifier, reports).
* ``sources``    readers and writers (raw page store, headline CSV, catalog, prediction sinks).
* ``plans``      whole jobs over a folder of tables, each a function of ``(spark, folder)``.
* ``streaming``  Structured Streaming versions of the extraction and fetch-log jobs.
"""

__version__ = "0.1.0"
