"""Column expressions that clean and classify report cells.

Each helper returns a native Spark ``Column``; they run inside whole-stage
code generation and never call Python per row.
"""
