"""Column expressions that run entirely in the JVM and are independent of the session time zone."""
