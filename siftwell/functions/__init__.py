"""Scalar helpers that take and return Spark SQL expression strings.

A rule set expands to hundreds of expression nodes. A SQL string reaches the JVM in a single Py4J call, whereas the
Column API needs about a dozen calls per node. Use the results with ``selectExpr``, ``where`` or ``expr``.
"""
