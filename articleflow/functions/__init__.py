"""Column functions (text metrics, URLs, timestamps) and the HTML reader for stored pages."""
