"""Column expressions for the text rules, and the HTML parsers of the two page kinds."""
