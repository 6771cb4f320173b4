"""Column-valued functions: native Spark expressions, no UDFs."""
