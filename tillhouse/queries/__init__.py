"""Ready-made queries, each a function of a session and the folder holding the input datasets.

Queries that store something take an optional ``output`` folder and otherwise use scratch space.
The ``*_sql`` modules state the same results in DuckDB SQL, and the tests compare the two.
"""
