"""Structured Streaming jobs.

Each ``run_*`` function starts a query over a streaming DataFrame and returns
the :class:`~pyspark.sql.streaming.StreamingQuery`; progress and operator
state live in ``checkpoint_dir``, so restarting with the same folder resumes
without losing or double-counting input.  The ``(spark, base_dir)`` functions
run a job over a table folder until the data present is consumed and return
the job's output store as a DataFrame.
"""
