"""Review analytics and recommendations for local-business review data, on Spark.

Every operator is a function from DataFrames to a DataFrame. Operators never
create sessions, print, or pull table-sized data to the driver; the work is
declared with the DataFrame API so Catalyst can prune columns, push filters
into the Parquet scan and choose join strategies at run time.

Subpackages:
    sources    reading, loading, storing and exporting tables
    functions  reusable column expressions (tokenizers, packed lists, hashing, geometry)
    operators  the analyses and recommenders, DataFrame -> DataFrame
    plans      runnable jobs: read the tables from a folder, run operators, write results
    streaming  incremental jobs over the review feed and the search log
"""

__version__ = "0.1.0"
