"""Operators that prepare text corpora for language-model training.

Each module holds one operator: functions that take and return Spark
DataFrames (or columns), and a thin query that reads its table from a folder.
"""
