"""Customer and order analytics on PySpark.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``ordermart.jobs`` lists
them all, and ``python -m ordermart`` runs any of them from a shell or a scheduler.
"""

__version__ = "0.2.0"
