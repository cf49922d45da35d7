"""Preparing text corpora for training language models.

Each module holds one operator on Spark DataFrames; :mod:`clickmart.llm.jobs`
applies them to stored tables.
"""
