"""Column expressions that run in the JVM and are independent of session time zone and ANSI mode.

Long expressions are SQL strings, which take one Py4J call instead of a dozen per operator.
"""
