"""Column expressions. All use built-in Spark functions, so they run as generated code on the JVM."""
