"""Statistical models of yield curves, fitted on Spark."""
