"""Market analytics implemented as DataFrame transformations.

Each package has a ``queries`` module that applies its transformations to the tables in a data
directory, and a ``sql`` directory with the equivalent queries in plain SQL.
"""
