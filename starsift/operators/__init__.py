"""Generic DataFrame operators, independent of the review and photo domains.

Each is designed for skewed inputs, where a single key or set of duplicate rows may account for a
third of the table.
"""
