"""Schemas and field mappings for party, provider and billed service records."""
