"""Generic DataFrame operators with no scheme-specific logic."""
