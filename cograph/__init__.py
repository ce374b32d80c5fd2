"""cograph: co-rating and weighted-graph analytics on Spark DataFrames.

Two families of jobs live here:

* ratings -- per-user rating histories, co-rating lists for every pair of
  movies, pair statistics, item similarity and rating prediction;
* graphs -- vertex sets, adjacency lists, initial shortest-path state and
  the iterative shortest-distance / shortest-path computations.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst plans it and the work is partitioned and shuffled by
Spark.  ``cograph.jobs`` wires the operators to the parquet tables of a
folder, one function per named job.
"""

__version__ = "0.1.0"
