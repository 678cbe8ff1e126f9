"""Column expressions; none of them starts a job or leaves the JVM."""
