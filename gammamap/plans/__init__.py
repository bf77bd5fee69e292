"""Analyses over the stored tables: each function takes ``(spark, root)``.

``root`` is the folder holding the ``<table>.parquet`` tables.  Every
function returns a lazy DataFrame; writing it out is left to the caller or to
the job helpers next to it.
"""
