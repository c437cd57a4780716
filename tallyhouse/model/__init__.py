"""Definitions of the operational tables, their constraints and the star schema."""
