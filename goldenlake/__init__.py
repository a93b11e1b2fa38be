"""goldenlake: master data, data quality and lake tables on Spark DataFrames.

Layout:

* ``sources``   readers and writers: Parquet tables, CSV, JDBC, versioned lake tables, merges.
* ``functions`` column expressions: missing-value tokens, text normalisation, match keys,
  string similarity, exact rounding.
* ``operators`` DataFrame-to-DataFrame building blocks: analytics, profiling, matching,
  golden records, quality rules, approximate summaries.
* ``plans``     end-to-end jobs over a folder of input tables (one function per job).
* ``streaming`` Structured Streaming versions of the landing and counting jobs.
"""

__version__ = "0.1.0"
