"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrame to DataFrame and,
below it, the report over a folder of tables that applies it to all documents.
"""
