"""Column expressions shared across jobs. All use built-in Spark functions and run entirely in the JVM."""
