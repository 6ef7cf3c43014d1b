"""Predictions, clusters, recommendations and anomaly scores.

Jobs with a ``cutoff`` train only on orders created before it. They report actual outcomes alongside
their predictions, so every run can be evaluated as a backtest.
"""
