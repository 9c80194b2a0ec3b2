"""streaming of floorgraph."""
