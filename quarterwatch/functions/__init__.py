"""Column expressions. Each takes column names or SQL fragments and runs inside the JVM."""
