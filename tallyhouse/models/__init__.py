"""DataFrame transformations that define the five warehouse tables."""
