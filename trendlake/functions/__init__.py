"""Column expressions composed from Spark's built-in functions.

All are independent of the session time zone and tolerate malformed input in ANSI mode.
"""
