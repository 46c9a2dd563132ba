"""Readers and writers for stored tables, landing files, exports and scratch storage."""
