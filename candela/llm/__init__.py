"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general DataFrame interface; ``queries`` applies them to stored tables.
"""
