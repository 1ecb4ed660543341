"""vigil: Spark jobs for Hadoop cluster monitoring and security analytics.

The package turns raw audit, authentication, GC and collector records into
typed event tables, enriches them with network-zone and sensitivity data,
answers filter, rollup, time-series and top-N queries, evaluates alert
policies with sliding windows, sequences and duplicate suppression, and
learns per-user behaviour profiles to flag anomalous days.

Layout:

* ``vigil.sources``   readers and parsers from landed raw tables to typed rows
* ``vigil.functions`` column helpers (principal names, path normalisation, ...)
* ``vigil.operators`` reusable DataFrame -> DataFrame operators
* ``vigil.plans``     named jobs, each a function of (spark, data_dir)
* ``vigil.streaming`` Structured Streaming variants of the jobs
"""

__all__ = ["session"]
