"""tablecraft: batch and streaming analytics over activity logs and warehouse tables on Spark.

The package is organised by layer:

* ``functions`` - column expressions (date parsing, strict integer parsing, labels).
* ``operators`` - reusable DataFrame operators (distributed ranking, top-k, count expansion).
* ``sources`` - readers and writers (Parquet tables, delimited text, JSON lines, JDBC).
* ``plans`` - the analyses themselves, one module per subject area.
* ``streaming`` - Structured Streaming versions of the ingest and running-total jobs.
* ``cli`` - a command-line runner (``python -m tablecraft list``).
"""

__version__ = "0.1.0"
