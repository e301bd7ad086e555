"""Jobs that each load a published CSV into a typed set."""
