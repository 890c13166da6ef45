"""Writers for published products and incrementally updated tables."""
