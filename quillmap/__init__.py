"""Topic clustering and corpus analytics for research-paper metadata, on Spark.

The package turns landed paper records into a clean corpus, builds hashed
TF-IDF features, clusters them with k-means, sets distant outliers aside,
scores, profiles and names the clusters, and answers statistics and search
requests over the labelled corpus.  Every step is a function from DataFrames
to DataFrames; only model-sized values (centres, IDF weights, thresholds)
ever reach the Spark driver.

Layout:
    sources/    declared schemas, table loading, paper and result files
    functions/  column expressions shared by the operators
    operators/  the DataFrame operators (cleaning, features, k-means, ...)
    plans/      whole jobs over a folder of tables, one per published query
    streaming/  incremental ingest of landed feed entries
"""

__version__ = "0.1.0"
