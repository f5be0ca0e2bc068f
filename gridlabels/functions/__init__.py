"""Column expressions shared by the operators.

All helpers return ``pyspark.sql.Column`` objects built from Spark's built-in
functions, so they run inside the JVM (and, outside lambda functions, inside
whole-stage code generation).  No Python UDF is used anywhere.
"""
