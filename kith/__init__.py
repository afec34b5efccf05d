"""kith: friendship-graph analytics as Spark DataFrame jobs.

``kith.sources``    readers for the typed tables and raw text uploads, report
                    layouts, and write-once table folders for re-runnable jobs
``kith.functions``  column expressions (ages, list cleaning, UTC buckets) and
                    distributed ranking helpers
``kith.operators``  DataFrame-to-DataFrame operators: links, shared friends,
                    friend ages, change-log merging, graph algorithms,
                    estimates and models
``kith.plans``      jobs of ``(spark, tables_dir)`` over a folder of tables
``kith.streaming``  Structured Streaming jobs over the change log
"""
