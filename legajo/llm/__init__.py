"""Operators that prepare large text collections for training language models.

Each module holds one operator and works on any table with the columns it
names; ``jobs`` applies them to a folder of Parquet tables. Nothing outside
this subpackage imports it.
"""
