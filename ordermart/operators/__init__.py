"""Reusable DataFrame operators that keep work distributed across the cluster regardless of data skew."""
