"""Predefined queries over a folder of the standard tables, each a function of (spark, folder).

Jobs write their output to the session's scratch space; call them through ``ringtrace.plans`` to
choose the output folders. The ``*_sql`` modules provide equivalent DuckDB SQL queries for tests.
"""
