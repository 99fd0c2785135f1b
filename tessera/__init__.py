"""tessera: table, window, stream and table-change analytics written on the PySpark DataFrame API.

Subpackages:

* ``sources``   -- readers and writers for the common file formats, file layout jobs and inventories.
* ``functions`` -- column-level building blocks (text cleaning, time parsing, buckets, arrays, UDFs).
* ``operators`` -- DataFrame-to-DataFrame operators (ordered neighbours, ranking, signal flickers,
  null handling, joins, summaries, table changes and change histories).
* ``streaming`` -- Structured Streaming jobs (stateful flicker counts, archiving, multi-writer ingest).
* ``plans``     -- the end-to-end jobs of each domain, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
