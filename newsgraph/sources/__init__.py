"""Readers and writers for the input tables, landing folder, record store and ledger."""
