"""Column expressions that use only built-in Spark SQL functions, so evaluation stays in the JVM."""
