"""DataFrame operators: audience, content, catalog, accounts, quality and maintenance."""
