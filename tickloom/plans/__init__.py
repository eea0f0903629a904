"""Predefined jobs that run on a directory of input tables.

Every public function in these modules is a job: it takes a SparkSession and the data directory and returns a
DataFrame. Jobs that write output also take `out_dir` and return the data read back from it. Rerunning with the
same `out_dir` resumes or overwrites the previous run; omitting it starts from scratch in a new directory.

Modules ending in `_sql` express the same results in plain DuckDB SQL, as a reference for readers and tests.
"""
