"""Column expressions shared by the operators: fixed-width text, dates and assertions.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation; none of it is a Python UDF.
"""
