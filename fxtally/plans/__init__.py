"""End-to-end jobs composed from the operators: volume, rates, landing, warehouse, refresh."""
