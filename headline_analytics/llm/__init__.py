"""Preparing text corpora for language-model training.

Each module holds one operator and the job that applies it to a data folder:
licence notices, personal data, nearest neighbours, near duplicates,
benchmark leaks, packing, repeated lines, quality scores, repeated passages
and binary token files.
"""
