"""Report tables composed from the operators: harmonised facts, dimensions,
indicators, quality rules, snapshot diffs and the scheduled refresh."""
