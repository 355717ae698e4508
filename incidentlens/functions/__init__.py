"""Column expressions: every function takes and returns ``Column`` objects.

They stay inside the JVM (whole-stage code generation), so the operators that
use them never leave Spark's execution engine for Python.
"""
