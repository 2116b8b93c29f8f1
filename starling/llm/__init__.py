"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents, pages or
conversations; :mod:`starling.llm.queries` applies them to stored tables.
"""
