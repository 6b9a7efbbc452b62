"""Spatial analysis of incidents: maps, hotspots, near repeats and patrol bases."""
