"""Column expressions: coordinates, time labels, value conversions."""

from gammamap.functions.coords import (
    distance_m,
    grid_key,
    grid_offset,
    local_x,
    local_y,
    round_coordinate,
    shift_origin,
    to_local_metres,
)
from gammamap.functions.timefmt import (
    day_bounds,
    day_label,
    epoch_to_local,
    good_time,
    local_date,
    time_label,
    utc_date,
)
from gammamap.functions.values import (
    normalize_condition,
    quadratic_drift,
    to_double,
    to_feature,
    to_point,
)

__all__ = [
    "day_bounds", "day_label", "distance_m", "epoch_to_local", "good_time", "grid_key",
    "grid_offset", "local_date", "local_x", "local_y", "normalize_condition",
    "quadratic_drift", "round_coordinate", "shift_origin", "time_label", "to_double",
    "to_feature", "to_local_metres", "to_point", "utc_date",
]
