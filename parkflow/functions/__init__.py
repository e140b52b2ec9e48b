"""Column expressions (local time, map grid, car-id parsing)."""
