"""Column expressions. Each function takes and returns ``Column`` objects and runs in the JVM."""
