"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

They demonstrate how the operators, jobs and streams fit together. The input directory is read-only:
queries that write data create a new store in the cluster's shared directory.
"""
