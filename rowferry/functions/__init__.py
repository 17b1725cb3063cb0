"""Row-level logic, written as Spark SQL expressions.

These functions take and return SQL expression strings for `F.expr` or `selectExpr`. Schemas can have
hundreds of fields, and a string reaches the JVM in one call, whereas a `Column` tree needs one call
per node. The same strings also work inside the lambda of a higher-order function.
"""
