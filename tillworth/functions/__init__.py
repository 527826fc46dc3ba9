"""Column expressions composed of built-in Spark functions. None of them reads data or triggers a Spark job."""
