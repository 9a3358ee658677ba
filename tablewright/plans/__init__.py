"""Built-in jobs for two order databases, which also serve as usage examples for the operators.

Each job takes a SparkSession and a database directory and returns its report as a DataFrame.
Jobs that write tables also accept an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job's result can be expressed in SQL, a DuckDB reference query of
the same name is stored alongside it, and the tests compare the job's output against that query.
"""
