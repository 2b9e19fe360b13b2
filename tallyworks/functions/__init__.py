"""Column expressions: tokenizers, event-line parsing, UTC time text."""
