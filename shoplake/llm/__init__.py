"""Operators that prepare a text corpus for training language models.

Documents are rows with an id and a text.  Every operator takes and returns
DataFrames; :mod:`shoplake.llm.queries` applies them to a folder of tables.
"""
