"""Built-in jobs, grouped by agency or purpose.

A job is a function that takes ``(spark, source_dir)`` and returns a DataFrame. Jobs that write also take
``store_dir``; if it is omitted, they use a new, empty store in the shared scratch directory. Most jobs have
an adjacent ``.sql`` file of the same name, which the tests use as an independent reference implementation.
"""
