"""Models trained on the order history.

For iterative fits, Spark first aggregates similar training rows into weighted cells, so the
iterations run on a table whose size does not grow with order volume. Scoring takes a single pass.
"""
