"""Operators over text collections: cleaning, deduplicating and encoding training documents.

Each module holds one operator as a general function of DataFrames; ``jobs``
applies them to a folder of tables.
"""
