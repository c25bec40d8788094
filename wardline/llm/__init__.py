"""Operators that prepare a text corpus for training language models.

A documents DataFrame has an integer ``doc_id`` and a string ``text``. Unless its docstring says otherwise, an operator
preserves all input rows and columns, and an output column overwrites an input column of the same name. Empty input
produces empty output. Each text is processed in full by a single task, so task memory grows with text length.
Nothing else in the library depends on this package.
"""
