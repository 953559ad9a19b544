"""DataFrame transformations for extraction, cleaning, loading and reporting."""
