"""Column expressions: text cleaning, hashtags, time formatting and exact rounding.

Everything here builds built-in Spark expressions, so it runs inside the JVM and
whole-stage code generation; nothing calls back into Python per row.
"""
