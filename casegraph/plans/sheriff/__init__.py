"""Jobs that process the sheriff's exports: gang membership, calls, custody and mugshots."""
