"""Readers for the colony's tables, sheet exports, plan files and plate workbooks."""
