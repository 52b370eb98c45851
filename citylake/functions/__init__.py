"""Column expressions: parsing, locating, projecting and classifying values."""

from citylake.functions.core import (
    CITY_BOX, TRUTHY_VALUES, district_from_address, district_from_code, in_district_range,
    is_truthy, loose_float, nan_to_null, parse_district, round_to, safe_share, to_double,
)
from citylake.functions.geometry import (
    all_rings, largest_ring, outer_rings, ray_cast, ring_bounds, ring_centroid, ring_edges,
)
from citylake.functions.labels import (
    DAY_COLUMNS, contains_any, day_hours, mode_flags, repair_mojibake, weekly_hours,
)
from citylake.functions.points import (
    make_point, point_from_json_array, point_from_latlon, point_from_text, point_from_wkb_hex,
)

__all__ = [
    "CITY_BOX", "TRUTHY_VALUES", "district_from_address", "district_from_code", "in_district_range",
    "is_truthy", "loose_float", "nan_to_null", "parse_district", "round_to", "safe_share",
    "to_double", "all_rings", "largest_ring", "outer_rings", "ray_cast", "ring_bounds",
    "ring_centroid", "ring_edges", "DAY_COLUMNS", "contains_any", "day_hours", "mode_flags",
    "repair_mojibake", "weekly_hours", "make_point", "point_from_json_array", "point_from_latlon",
    "point_from_text", "point_from_wkb_hex",
]
