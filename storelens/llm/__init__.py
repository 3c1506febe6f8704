"""Preparing text for language-model training: one module per operator.

Every module has a DataFrame function with its own parameters and a
``*_job(spark, base_dir)`` that applies it to a whole table.  Nothing outside
this package imports it.
"""
