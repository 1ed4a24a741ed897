"""Operators that turn a raw text corpus into training data for language models.

Each is a DataFrame transformation that ``queries`` runs on a directory of tables. Columns added by an operator
replace input columns of the same name; all other columns pass through unchanged.
Nothing else in the library depends on this package.
"""
