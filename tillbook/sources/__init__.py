"""Readers and writers for the store, upload folders, CSV exports and scratch space."""
