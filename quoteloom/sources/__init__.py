"""Readers for the tables a market-data team keeps next to the store."""
