"""Readers for stored tables, JSON Lines files, word lists and deliveries."""
