"""Column expressions. All run natively in the JVM, without Python UDFs."""
