"""Column functions: JSON payload codec, timestamp text, record ids and coordinates.

Every function here takes and returns ``Column`` expressions built from Spark's own
functions, so they run inside whole-stage code generation on the executors.
"""

from fleetlake.functions.codec import (decode_record, encode_value,
                                       object_keys, payload_text)
from fleetlake.functions.geo import (arrived_directional, arrived_quadrant, haversine_km,
                                     location_json, pack_location, unpack_latitude,
                                     unpack_location, unpack_longitude)
from fleetlake.functions.ids import record_id
from fleetlake.functions.routes import route_step
from fleetlake.functions.times import iso_text

__all__ = [
    "arrived_directional", "arrived_quadrant", "decode_record",
    "encode_value", "haversine_km", "iso_text", "location_json", "object_keys", "pack_location",
    "payload_text", "record_id", "route_step", "unpack_latitude", "unpack_location",
    "unpack_longitude",
]
