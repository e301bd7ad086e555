"""Record linkage jobs that match people across sources with no shared id."""
