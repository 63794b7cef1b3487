"""Reusable table operators, each a DataFrame -> DataFrame plan."""
