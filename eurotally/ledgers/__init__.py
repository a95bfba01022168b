"""Build validated trade and cash ledgers in EUR from statement text and typed feeds."""
