"""Readers for stored tables and the validated inputs built from them."""
