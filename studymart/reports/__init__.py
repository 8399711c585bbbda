"""Totals, rankings, trends and dashboard datasets over the normalized model."""
