"""floorgraph: indoor walking graphs and facility siting on Spark.

The library turns CAD floor-plan features (space outlines, door leaves and
text labels) into weighted walking graphs, reads stored walking graphs,
computes network measures of them and picks the best place on each storey
for a shared resource such as a defibrillator.  Every operator takes and
returns DataFrames keyed by upload, storey or graph, so one job handles any
number of drawings.
"""

__all__ = ["config"]
