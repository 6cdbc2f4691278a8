"""Bulk inserts: parse raw JSON rows against the declared schemas and enforce table constraints."""
