"""Jobs that read and write tables, invoked by the CLI."""
