"""Column expressions that use only Spark's built-in functions, so they run inside the JVM.

Arguments typed `str` are column names in SQL syntax.
"""
