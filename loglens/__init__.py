"""loglens: log and event analytics on Spark DataFrames and Structured Streaming.

The package is layered:

* ``functions`` - column expressions (field splitting, integer parsing, IPv4
  numbers, URL hosts, tokens, UTF-8 decoding).  They stay inside Spark's
  whole-stage code generation; nothing runs row by row in Python.
* ``sources`` / ``sinks`` - reading tables, text, message logs, JDBC and
  file streams; writing tuple text, JSON, partitioned tables and keyed stores.
* ``operators`` - composable ``DataFrame -> DataFrame`` transformations.
* ``plans`` - whole batch jobs over a folder of tables.
* ``streaming`` - the Structured Streaming jobs.
"""

__version__ = "0.1.0"
