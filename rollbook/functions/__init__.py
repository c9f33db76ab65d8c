"""Column expressions built from native Spark SQL functions, so all evaluation stays in the JVM."""
