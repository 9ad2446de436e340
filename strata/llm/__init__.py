"""Preparing text corpora for language-model training.

Deduplication, filtering, extraction, mixing, encoding and packing of documents
as Spark jobs. ``jobs`` holds one function per job over a data folder; every
other module is an operator with its own parameters.
"""
