"""Column expressions built as Spark SQL strings.

The models have hundreds of expressions. SQL strings send a whole projection to the JVM in one call,
whereas the ``Column`` API needs several calls per operator. The resulting plan is the same.
"""
