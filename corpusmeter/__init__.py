"""corpusmeter: collect and profile text corpora with Spark DataFrames.

The library turns index pages into download manifests, fetches files on the
executors, checks that a corpus is big enough, and profiles every file
(character size, word counts, SHA-256 digest, run date).  It also keeps the
operational record of such a job honest: fetch health, retries, folder
listings, run logs, version history and word statistics over the current
corpus.

Sub-packages:

* ``functions`` -- ``Column -> Column`` building blocks (decoding, words,
  digests, names, dates, anchors).
* ``sources``   -- readers and writers (Parquet tables, text files, folder
  listings, HTTP fetch on the executors).
* ``operators`` -- ``DataFrame -> DataFrame`` relational building blocks
  (versions, tokens, ranking, links, gates, sketches, components).
* ``plans``     -- the jobs and reports, each a function of
  ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
