"""Column expressions that use only Spark's built-in functions.

Arguments are column names or SQL expressions. Each expression is sent to the JVM as a single SQL
string, which builds the plan much faster than one Python call per arithmetic operator.
"""
