"""NumPy kernels that run on Arrow batches, for operations with no Spark built-in."""
