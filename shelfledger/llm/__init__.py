"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and:

- treats null text as empty and never truncates long text;
- drops rows with a null ``doc_id``, since they cannot be identified in the output;
- ignores other columns, so they cannot collide with internal ones (filters pass them through unchanged);
- returns an empty DataFrame with the usual schema for empty input.

Nothing else in the library imports this package.
"""
