"""Composable DataFrame transformations. They do not read from or write to user paths."""
