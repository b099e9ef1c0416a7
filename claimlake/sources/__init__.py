"""Schemas, readers and writers for the landing tables and the lake layers."""
