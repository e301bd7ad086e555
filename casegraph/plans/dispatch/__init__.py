"""Jobs for the dispatch database: calls for service, dispatched units, involved parties and staff."""
