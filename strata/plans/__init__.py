"""Jobs of the sales, fleet, governance and cost flows.

Each ``run_*`` function takes ``(spark, tables_dir)`` (plus keyword parameters), reads the tables it
needs from ``tables_dir`` and returns a DataFrame; transforms are plain ``DataFrame -> DataFrame``
functions that do no I/O, so the batch and streaming paths share them.
"""
