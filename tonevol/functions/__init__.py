"""Column expressions that run in the JVM and work with any session time zone or ANSI setting."""
