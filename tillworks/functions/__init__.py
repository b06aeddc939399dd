"""Column expressions composed of built-in Spark functions, evaluated entirely in the JVM."""
