"""Preparing text for training language models.

Each module holds one operator on DataFrames of documents, conversations or
vectors; ``queries`` applies them to the tables of a folder.
"""
