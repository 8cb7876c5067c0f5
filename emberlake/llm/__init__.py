"""Operators that prepare text for training language models.

Each module holds one operator with a general interface; ``reports`` applies them to the
``documents`` table. Nothing else in the library imports this package.
"""
