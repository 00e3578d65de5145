"""Scans of the delivered tables and the delivery catalogue."""
