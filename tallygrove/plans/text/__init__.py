"""Word statistics over plain text."""
