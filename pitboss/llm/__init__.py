"""Operators that turn a crawl of documents into training data.

Each module holds one operator with a general interface, and a function of
``(spark, folder)`` that applies it to a whole table of a folder.
"""
