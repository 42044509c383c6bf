"""Composite plans: the fact build, the whole star schema, exports and refreshes."""
