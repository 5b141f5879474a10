"""Column expressions for money, text and time. All of them run inside the JVM."""
