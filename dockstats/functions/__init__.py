"""Column expressions. Everything here runs inside the JVM, one row at a time."""
