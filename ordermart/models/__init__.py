"""Warehouse models, implemented as pure DataFrame transformations.

The models perform no I/O. The nightly, incremental and streaming jobs all share them, so each business
rule is defined once.
"""
