"""DataFrame transformations over the retailer's tables."""
