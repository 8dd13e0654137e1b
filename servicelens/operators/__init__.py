"""Reusable DataFrame operators: joins, grouped lists, windows and reshaping."""
