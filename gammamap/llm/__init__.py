"""Preparation of language-model training text: filtering, deduplication, scoring, mixing, encoding.

Every operator takes DataFrames and returns DataFrames.  Text columns may be
null or empty, tables may be empty, and extra columns are ignored unless an
operator says that it keeps them.  Executors import this package, so ship it
with the job (``--py-files``) when it is not installed on them.
"""
