"""Readers for source extracts and writers for output tables and exports."""
