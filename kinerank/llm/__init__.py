"""Prepare a text corpus for training language models: filter, deduplicate, mix and tokenize.

Operators take a DataFrame with a string ``text`` column and, where required, an integer ``doc_id``
and a ``source``. Operators that return their input rows preserve all other columns, overwriting
any that share a name with an output column. ``queries`` runs each on a directory of tables.
"""
