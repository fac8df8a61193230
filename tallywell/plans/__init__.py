"""Analyses, organized into one package per business area.

Each package has lazy ``DataFrame -> DataFrame`` transformations, jobs that write their results,
and a ``queries`` module that runs each analysis on a dataset directory with default settings.
"""
