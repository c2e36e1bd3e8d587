"""Explicit input schemas. Inference is avoided because codes like ``0530`` must stay strings."""

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"

_FLIGHT_FIELDS = (
    "origin_airport string, destination_airport string, origin_city string, "
    "destination_city string, distance double, fly_date date"
)

FLIGHT_RECORDS_SCHEMA = f"line_id bigint, {_FLIGHT_FIELDS}"

REGISTER_SCHEMA = "airport_code string, region string, country string, latitude double, longitude double"

TABLE_SCHEMAS = {
    "flights": f"flight_id bigint, {_FLIGHT_FIELDS}, seats int",
    "flight_feed": f"message_id bigint, sent_at timestamp, {_FLIGHT_FIELDS}",
    "flight_lines": LINES_SCHEMA,
    "coordinate_lines": LINES_SCHEMA,
    "airport_list_lines": LINES_SCHEMA,
    "airport_coordinates": REGISTER_SCHEMA,
    "gazetteer": (
        "lookup_text string, hit_rank int, "
        "components struct<city: string, state: string, country: string>, "
        "geometry struct<lat: double, lng: double>"
    ),
    "route_requests": (
        "request_id bigint, fly_date date, origin_city string, destination_city string"
    ),
    "airport_pairs": "pair_id bigint, from_airport string, to_airport string",
    "date_windows": "window_id bigint, start_date date, end_date date",
}

FLIGHT_TYPES = dict(column.split() for column in TABLE_SCHEMAS["flights"].split(", "))
