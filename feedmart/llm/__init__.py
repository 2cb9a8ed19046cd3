"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies them
to a folder of tables and returns compact, comparable results.  Documents are
frames with ``doc_id`` and ``text``; other columns are ignored unless a module
says that it keeps them.
"""
