"""Catalog declarations: property types, entity and association types, entity sets and mappings."""
