"""Operators that prepare text corpora for training language models.

Each module is one operator with its own interface; :mod:`tidemark.llm.jobs`
applies them to the tables of a folder.
"""
