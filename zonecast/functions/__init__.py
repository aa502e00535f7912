"""Column expressions: text, time, JSON and HTML. All of them run in the JVM."""
