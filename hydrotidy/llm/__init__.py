"""Preparing text corpora for language-model training: cleaning, scoring, deduplication, tokens and vectors.

Every operator takes and returns DataFrames. Text work inside tasks runs on whole Arrow batches as numpy arrays
(``text_arrays``); Spark partitions, shuffles and joins the rows.
"""
