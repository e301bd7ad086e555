"""Jobs that process police departments' arrest exports, arrest logs and incident logs."""
