"""Column expressions for numeric operations, timestamps, map projections, geometries and burn severity."""
