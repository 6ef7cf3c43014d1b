"""Detail rows and subtotals for tracing a published metric back to its source data.

Each job exposes an intermediate stage of a model or an alternative view of the same rows.
"""
