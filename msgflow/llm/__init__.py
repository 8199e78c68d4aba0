"""Preparation of training text for language models.

Each module is one operator over a table of documents (or pages).  Operators
name the columns they read, keep their own output names, and leave the rest
of the row alone; ``queries`` applies them to the tables of a data folder.
"""
