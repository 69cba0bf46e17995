"""Jobs that prepare text corpora for language-model training.

Each module holds one operator: a general function on DataFrames, and a job
``(spark, folder)`` that applies it to a folder of Parquet tables.
"""
