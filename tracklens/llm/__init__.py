"""Operators that turn a crawl into training data: archives, filters, near-duplicates, token files.

Every operator takes DataFrames and parameters and returns a DataFrame; the
ready-made jobs over a folder of tables are in :mod:`tracklens.llm.jobs`.
"""
