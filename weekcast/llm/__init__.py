"""Preparing text collections for training language models.

Each module holds one operator on documents, pages or vectors; ``queries``
applies the operators to the tables of a data folder.
"""
