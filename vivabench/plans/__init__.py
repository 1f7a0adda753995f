"""Predefined queries over a directory of benchmark tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that run a job or a stream write
its output to a scratch directory; call the job directly to choose the output location.
"""
