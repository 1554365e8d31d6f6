"""Scalar expressions, built as Spark SQL strings for ``selectExpr``, ``where`` and ``expr``.

A wide feed needs hundreds of expression nodes. SQL strings reach the JVM in one call, whereas
``Column`` objects would take several calls per node.
"""
