"""DataFrame transformations and their underlying statistics."""
