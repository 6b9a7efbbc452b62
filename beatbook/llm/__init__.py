"""Operators that prepare a text corpus for training language models.

Each module defines one DataFrame operator, and `queries` applies them to the stored tables. An
operator that adds columns overwrites input columns of the same name and passes all others through.
"""
