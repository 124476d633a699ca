"""Batch jobs and reports, with one package per subject area.

Each package contains DataFrame transformations and the jobs that write their results.
``queries.py`` runs them against a directory of input tables, and ``sql/`` holds the equivalent
DuckDB SQL that the tests use as a reference for each result.
"""
