"""Column functions composed from Spark built-ins, so they run inside the JVM.

Functions applied to every column of a wide table take the column name and build a single SQL
expression, which is many times faster to plan than a chain of Column calls.
"""
