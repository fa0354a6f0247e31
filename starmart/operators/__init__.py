"""Reusable DataFrame transformations for dimensional modelling on any star schema."""
