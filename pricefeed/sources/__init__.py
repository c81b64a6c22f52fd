"""Readers for landed archives and input tables, and writers for stored tables and exports."""
