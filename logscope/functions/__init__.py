"""Column expressions: key naming, line rules, JSON checks and alert text."""
