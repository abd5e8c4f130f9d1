"""Operators for preparing language-model training text on Spark.

Each module holds one operator with a general interface over DataFrames; ``jobs.py``
applies them to the tables of an input folder.
"""
