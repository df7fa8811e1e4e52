"""segtree: hierarchical segmentation and cluster profiling on Spark.

Rows are cleaned and encoded into feature vectors, split with k-means again
and again until every segment is small, and every feature's values are
counted at every node of the resulting tree.  Memberships, centres,
profiles, shares and drill-down views are ordinary DataFrames; nested JSON
documents are an export format.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
