"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. `queries` applies each operator to its table.

Operators that add columns overwrite input columns with the same name and pass the rest through.
"""
