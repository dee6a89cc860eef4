"""SQL expressions for the service's text rules, and ordered numbering."""
