"""Column expressions. They run inside the JVM and trigger no job."""
