"""Stock-movement reporting for pharmacy chains, on Spark."""
