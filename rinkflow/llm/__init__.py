"""Operators and jobs that prepare text and vector corpora for training language models.

Each operator takes DataFrames and column names and returns a DataFrame;
``queries`` applies them to the tables ``documents``, ``pages``, ``labels``
and ``embeddings`` of one folder.
"""
