"""Column expressions used inside the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""
