"""sextant: survival, digit and image-scoring analytics on Spark DataFrames.

The package takes passenger manifests, digit records, photos, detector output and
small tensors from raw files to evaluated predictions, using only Spark's public
DataFrame, SQL, MLlib and Structured Streaming APIs.

Layout:
    sources/    readers and writers (Parquet tables, CSV dialects, ARFF, IDX, images)
    functions/  column expressions (tensors, text, buckets)
    operators/  DataFrame -> DataFrame building blocks (dedup, metrics, curves, models)
    plans/      whole jobs, each a function of (spark, data_dir)
    streaming/  Structured Streaming jobs that survive restarts
"""

__version__ = "0.1.0"
