"""Operators for preparing large text corpora as language-model training data.

Each operator is a function from DataFrames to DataFrames. Texts are processed
whole, in Arrow batches cut to a bounded number of bytes; everything that must
meet across documents (shingles, windows, postings, lengths) goes through Spark
shuffles, with intermediate tables kept in the cluster's shared folder.

``queries`` holds the ready-made jobs: each reads its tables from a folder.
"""
