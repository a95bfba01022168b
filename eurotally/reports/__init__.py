"""Ledger reports and the tax form."""
