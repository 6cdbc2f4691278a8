"""Order intake, change capture, data-quality checks and sales analytics for a web shop, on PySpark."""
