"""Detailed analyses that complement the marts: momentum, spread, outliers and comparable sales."""
