"""Operators for preparing language-model training data.

Nothing else in the library imports this subpackage.  Every operator takes
and returns DataFrames; ``jobs`` applies them to a data folder.
"""
