"""Constants of the drawing convention and the walking calibration.

The values follow the CAD layer naming used by the drawings this library
reads and the walking speed clocked by hand for them.  They are plain
module constants so callers can pass different ones to the operators that
take them as parameters.
"""

from typing import NamedTuple

# SQL LIKE pattern of space outline layers; '_' matches any one character,
# so the blanks in names such as 'P1 superfici attuali perimetro' match.
OUTLINE_LAYER_PATTERN = "%superfici_attuali_perimetro%"

# Outline layers that match the pattern but are not storeys.
EXCLUDED_OUTLINE_LAYERS = (
    "PT_N d-s superfici attuali perimetro",
    "PT_N d-s superfici attuali perimetro bar",
)

# SQL LIKE pattern (case-sensitive) of door layers and the CAD entity class
# of a straight door leaf.
DOOR_LAYER_PATTERN = "%porte%"
DOOR_SUBCLASS = "AcDbEntity:AcDbLine"

# Door leaves this long or shorter are stubs, not doors.
DOOR_MIN_LENGTH = 0.5

# Length of the probe drawn from a leaf's start, away from the leaf.
PROBE_REACH = 0.3

# Text that marks a label point as lying in corridor space (any case).
CORRIDOR_WORD = "corridoio"

# Walking calibration: 51 seconds clocked over 5,594 length units.
CALIBRATION_SECONDS = 51
CALIBRATION_UNITS = 5594


class Pace(NamedTuple):
    """Walking speed: ``seconds`` for ``units`` of length, both whole numbers so that ties stay exact."""

    seconds: int = CALIBRATION_SECONDS
    units: int = CALIBRATION_UNITS


USUAL_PACE = Pace()

# Side of the square cells used to join geometries by location.
GRID_CELL = 4.0
