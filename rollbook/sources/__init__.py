"""Readers for historical loads and for landed CSV and JSON files."""
