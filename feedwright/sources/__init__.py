"""Inputs and outputs: landed tables, raw tab-separated feeds, CSV exports."""
