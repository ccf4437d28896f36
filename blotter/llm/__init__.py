"""Operators that turn web pages and raw documents into training data for language models.

Words are delimited by ASCII whitespace, unless an operator documents otherwise.
``queries`` applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""
