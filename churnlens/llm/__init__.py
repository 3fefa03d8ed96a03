"""Preparing text corpora for language-model training, at corpus scale.

Each module holds one operator: a function from a DataFrame to a DataFrame.
``jobs`` applies them to the ``documents`` and ``pages`` tables of a folder.
Nothing else in the library imports this subpackage.
"""
