"""Column expressions for timestamps, text and JSON. All run in the JVM except Unicode normalization."""
