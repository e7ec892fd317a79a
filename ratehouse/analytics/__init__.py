"""Reports on quotes, polling and the warehouse, implemented as DataFrame transformations."""
