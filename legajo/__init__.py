"""legajo: case-register analytics on Spark.

Cleans, standardises, links and reconciles juvenile-court case registers and
produces report tables, all as DataFrame operations.
"""
