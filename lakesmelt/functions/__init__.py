"""Expressions and type rules used by the operators. All expressions are evaluated in the JVM.

Helpers applied to every column of an inferred schema return SQL strings, so a table with
hundreds of columns needs one Py4J call per column rather than dozens.
"""
