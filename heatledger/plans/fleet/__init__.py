"""Overviews of all plants, their equipment and their inspectors."""
