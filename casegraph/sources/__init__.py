"""Readers for agency tables, CSV deliveries, image folders and relational databases."""
