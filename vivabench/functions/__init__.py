"""Row-level Spark SQL expression builders.

Each function takes and returns Spark SQL expression strings for use in ``selectExpr``, ``where``, ``F.expr`` or
``spark.sql``. Expressions can therefore be defined without a SparkSession, and all of them run in the JVM.
"""
