"""Operators that turn a crawl of documents into training data.

Each module holds one operator with its own parameters and a thin job over the
sample tables: language identification, near-duplicate removal, personal-data
masking, source mixing, sequence packing, quality scoring and rules, vector
search, archive fixity and main-text extraction.
"""
