"""Health visit jobs: graph loading, typed and redacted exports, and user-defined properties."""
