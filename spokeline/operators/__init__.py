"""Reusable relational steps: current order versions, basket pairs, sequences and sketches."""
