"""Scalar expression helpers. Most return Spark SQL strings, so they also compose inside SQL lambdas."""
