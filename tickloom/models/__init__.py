"""Statistical models of returns and volumes, fitted from Spark aggregates."""
