"""Column expressions for dates, text, names and markup. All of them run inside the JVM."""
