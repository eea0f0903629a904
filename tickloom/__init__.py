"""Market-tick analytics on Spark: from an exchange feed to bars, pair ratios, audits and models."""

__version__ = "0.1.0"
