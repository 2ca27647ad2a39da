"""DataFrame transformations for the scheme's loads and reports."""
