"""Operators that turn raw web text into training data for language models.

Each module holds one operator over DataFrames; :mod:`tillfeed.llm.jobs` holds
ready-made jobs that run them over a folder of tables.
"""
