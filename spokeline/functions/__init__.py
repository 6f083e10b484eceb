"""Column-level formulas: money, ratios, whole months and text normalisation."""
