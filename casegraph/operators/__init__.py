"""Generic DataFrame operators with no agency-specific logic."""
