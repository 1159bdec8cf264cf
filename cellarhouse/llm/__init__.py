"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface (any key and text
column) and the job that applies it to a folder's ``documents`` table.
"""
