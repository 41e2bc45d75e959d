"""Text preprocessing for language model training.

Operators take a DataFrame with a ``text`` column and append result columns, overwriting those with
the same name and preserving the rest. ``queries`` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""
