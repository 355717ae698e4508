"""Operators that prepare text, vectors and conversations for model training.

Each module holds one operator with a general interface; ``jobs`` applies them
to whole tables.  Nothing else in the library imports this package.
"""
