"""Storage layers (bronze, silver, warehouse) and the ETL jobs that maintain them."""
