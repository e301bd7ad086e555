"""Column expressions for cleaning and parsing individual values.

Every function takes a ``Column`` or an exact column name and uses only built-in Spark functions, so
it runs in the JVM. Invalid input returns null instead of raising an error.
"""
