"""Statistical models of prices and ratios, fitted and applied with Spark."""
