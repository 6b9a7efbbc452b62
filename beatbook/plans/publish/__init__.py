"""Build the published incident table and its variants."""
