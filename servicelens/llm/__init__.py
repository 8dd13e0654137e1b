"""Preparation of language-model training data: quality rules, duplicate and
leak removal, token counts, source mixing, toxicity and secret scans, and
sharding. Each operator takes DataFrames; ``jobs`` runs them over a folder of
input tables."""
