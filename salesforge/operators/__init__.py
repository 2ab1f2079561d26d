"""Lazy DataFrame operators: cleaning, quality checks, KPIs, analytics."""
