"""Maintenance of the manually curated alias list: renames, typos and unlisted names."""
