"""Column expressions that stay inside Spark's JVM engine."""
