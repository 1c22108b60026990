"""End-to-end jobs: the batch lake refresh and the streaming means, plus checks and reports.

Each public function in the ``*_jobs`` modules takes a Spark session and the
folder holding the input tables (``<folder>/<table>.parquet``) and returns
the job's result as a DataFrame, after performing any writes the job owns.
"""
