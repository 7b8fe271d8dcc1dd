"""Operators that turn a raw corpus into training data for language models.

The rest of the library does not depend on this package. The package's ``README.md`` lists the operators,
and ``queries`` applies each of them to the tables in a directory.
"""
