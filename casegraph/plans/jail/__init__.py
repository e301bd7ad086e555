"""Jobs for the county jail's exports: bookings, charges and booking photos."""
