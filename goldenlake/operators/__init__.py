"""DataFrame-to-DataFrame operators. Column names are parameters; nothing here reads files."""
