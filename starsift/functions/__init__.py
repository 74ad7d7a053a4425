"""Column expressions. All are composed of built-in Spark functions and run in the JVM."""
