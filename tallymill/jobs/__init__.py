"""Job entry points that take input and output paths. Each is also a CLI subcommand."""
