"""Column expressions composed from built-in Spark functions, so they run in the JVM."""
