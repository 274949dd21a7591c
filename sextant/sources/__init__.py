"""Readers and writers: Parquet tables, CSV dialects, ARFF, IDX and image folders."""
