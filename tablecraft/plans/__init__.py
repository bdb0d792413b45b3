"""The analyses, one module per subject area.

Each analysis is a function from DataFrames to a DataFrame.  Each module also has ``run_*``
functions taking ``(spark, root)``: they read the raw tables under ``root`` and run the
analysis with its standard parameters.  Where a result can be stated in plain SQL, the
module holds that statement as a ``*_SQL`` constant; the test suite runs it in DuckDB over
the same tables and compares.
"""
