"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and, where useful, a job that
applies it to a folder of tables (``<folder>/<table>.parquet``).
"""
