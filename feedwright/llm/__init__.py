"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface; :mod:`feedwright.llm.queries`
applies them to whole tables. Nothing else in the library imports this subpackage.
"""
