"""Relational, data-quality, numbering and graph operators over DataFrames."""
