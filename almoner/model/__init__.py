"""Data model: the scheme's labels and limits, and the schema of every table."""
