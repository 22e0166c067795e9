"""Data mart reports, implemented as DataFrame transformations."""
