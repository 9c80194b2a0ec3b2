"""operators of floorgraph."""
