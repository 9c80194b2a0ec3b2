"""plans of floorgraph."""
