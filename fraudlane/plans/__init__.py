"""Query jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

A job reads the stored tables of ``data_dir``, composes the operators, writes the
tables its step owns (features, queue, audit, outboxes) under the shared checkpoint
folder, and returns the result rows.
"""
