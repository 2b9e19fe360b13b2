"""DataFrame operators: running aggregates, windows, reservations, parsing, iteration, callbacks."""
