"""fundscope: fund managers' stock trades, from crawled web pages to reports, on Spark.

The package turns crawled pages (fund listings, index member lists, per-fund activity
pages) into three clean tables -- funds, companies and the trade fact -- and answers
questions over them: who trades most, how positions evolve, which sectors funds favour.

Layout:

* ``sources``   -- reading the input tables, storage sinks (Parquet, JDBC), fetching.
* ``functions`` -- column expressions shared by many jobs (trade typing, span extraction).
* ``operators`` -- DataFrame -> DataFrame building blocks (parsing, cleaning, reports).
* ``plans``     -- end-to-end jobs taking ``(spark, root)``: read tables, run operators, write.
* ``streaming`` -- Structured Streaming versions of the page loads.
"""

__version__ = "0.1.0"
