"""Catalogue maintenance jobs and catalogue-driven loads."""
