"""DataFrame transformations for community, author and thread analytics."""
