"""functions of floorgraph."""
