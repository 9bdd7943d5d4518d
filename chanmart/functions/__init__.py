"""Column expressions shared by the table operators.

All of them are built-in Spark expressions, so they run inside whole-stage code generation
and never leave the JVM.
"""
