"""Column expressions shared by all jobs. Each is built from Spark functions and runs in the JVM."""
