"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions,
so the work stays inside whole-stage code generation.
"""
