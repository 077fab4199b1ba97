"""Entry points that run each job and report against a directory of raw files.

Each public function in a ``queries`` module takes ``(spark, data_dir)`` and returns a DataFrame. It
reads the raw files, uses the default parameters and writes any output to a new directory under
``spark.checkpoint.dir``. Where a ``.sql`` file of the same name exists, it provides a reference
implementation in plain SQL, and the tests compare the two results.
"""
