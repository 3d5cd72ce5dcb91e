"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, read no other
columns unless documented, and treat null text as empty. The rest of the library does not depend on them.
"""
