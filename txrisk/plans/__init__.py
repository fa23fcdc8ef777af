"""Jobs: read the tables from a folder, compose the operators, and write results.

Each job is a function of ``(spark, data_dir, ...)`` that returns a DataFrame.
Jobs that must persist a table write it below ``out_dir`` (default: a fresh folder
under the shared ``spark.checkpoint.dir``) and return the table read back.
"""
