"""Metrics for the bilingual dashboard, computed from the marts for any selection."""
