"""DataFrame transformations: generic operators and transit-specific logic."""
