"""DataFrame transformations for the star schema: cleaning, dimensions and the fact table."""
