"""Operators for preparing language-model training data at corpus scale.

Each module holds one job: an operator on DataFrames with its own general
interface, and a query function of ``(spark, tables_dir)`` that applies it to
a whole table. Nothing else in the library imports this package.
"""
