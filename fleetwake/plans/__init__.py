"""Batch jobs.

Each job has a DataFrame transformation, which holds the logic, and an entry point taking
``(spark, data_dir)``, which reads the tables in that directory. Jobs that write also take a
``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
