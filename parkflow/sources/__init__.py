"""Readers for the stored feed tables and for raw delivered feed files."""
