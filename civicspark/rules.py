"""Fixed rule tables and constants of the civic jobs.

Data-driven rules (offense classes, area spelling fixes) live in the
``rule_codes`` table; the values below are the ones that come with the
source formats themselves.
"""

from __future__ import annotations

# Incident CSV header aliases: canonical column -> header names as they read
# after lowercasing and removing every character outside [a-z0-9_].
INCIDENT_HEADER_ALIASES: dict[str, list[str]] = {
    "incident_id": ["complaint", "complaintnumber", "rptno", "report_no", "incidentnum"],
    "occurred_date": ["dateocc", "date_occ", "dateoccurred", "incident_date", "incidentdate"],
    "occurred_time": ["timeocc", "time_occ", "occurredfromtime"],
    "address": ["ileadsaddress", "address", "location", "incidentlocation"],
    "address_secondary": ["intersectionotherloc"],
    "district": ["district"],
    "neighborhood": ["neighborhoodname", "neighborhood_name", "neighborhood"],
    "ward": ["ward", "wardno", "nbhdnum"],
    "longitude": ["xcoord", "x_coord", "longitude"],
    "latitude": ["ycoord", "y_coord", "latitude"],
    "crime_code": ["crimecode", "crime_code", "offensecode", "nibrs"],
    "crime_description": ["description", "crimedescr", "offense", "incidentnature"],
    "ucr_category": ["ucr_type", "ucrtype", "nibrscategory", "crimeagainst", "srs_ucr"],
    "is_crime": ["flag_crime", "flagcrime"],
    "is_unfounded": ["flag_unfounded", "flagunfounded"],
    "firearm_used": ["firearmused"],
    "felony_misd": ["felmisdcit"],
    "is_supplemented": ["incidenttpsupr", "incidentsupplemented"],
}

# Canonical incident columns in table order.
INCIDENT_FIELDS: list[str] = list(INCIDENT_HEADER_ALIASES)
INCIDENT_DOUBLE_FIELDS = ("longitude", "latitude")
INCIDENT_COLUMNS: list[str] = INCIDENT_FIELDS + ["_source", "_ingested_at", "year", "month"]

# Transit feed members: required columns, then optional (null-filled) ones,
# each in table order.
TRANSIT_MEMBERS: dict[str, dict[str, list[str]]] = {
    "stops.txt": {
        "required": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
        "optional": ["stop_code", "stop_desc", "zone_id", "stop_url", "location_type",
                     "parent_station", "wheelchair_boarding"],
        "order": ["stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon",
                  "zone_id", "stop_url", "location_type", "parent_station",
                  "wheelchair_boarding"],
    },
    "routes.txt": {
        "required": ["route_id", "route_short_name", "route_long_name", "route_type"],
        "optional": ["agency_id", "route_desc", "route_url", "route_color", "route_text_color"],
        "order": ["route_id", "agency_id", "route_short_name", "route_long_name", "route_desc",
                  "route_type", "route_url", "route_color", "route_text_color"],
    },
    "trips.txt": {
        "required": ["route_id", "service_id", "trip_id"],
        "optional": ["trip_headsign", "trip_short_name", "direction_id", "block_id", "shape_id",
                     "wheelchair_accessible", "bikes_allowed"],
        "order": ["route_id", "service_id", "trip_id", "trip_headsign", "trip_short_name",
                  "direction_id", "block_id", "shape_id", "wheelchair_accessible",
                  "bikes_allowed"],
    },
}

# Service region box for stop coordinates (degrees, bounds inclusive).
STOP_LAT_RANGE = (38.3, 39.0)
STOP_LON_RANGE = (-91.0, -89.7)

# Census: the two study counties, the missing-value marker, and the columns
# of the full-form payload.
STUDY_COUNTIES = ("510", "189")
CENSUS_INCOME = "B19013_001E"
CENSUS_RENT_TOTAL = "B25070_001E"
CENSUS_RENT_BUCKETS = ("B25070_007E", "B25070_008E", "B25070_009E", "B25070_010E")

# Area kinds; only residential areas are published.
RESIDENTIAL = "residential"

# Rule names inside the rule_codes table.
RULE_OFFENSE_CLASS = "offense_class"
RULE_AREA_SPELLING = "area_spelling"
OTHER_CLASS = "other"

# Model table: features, target, split seed and train share.
ML_FEATURES = ["avg_monthly_incidents", "avg_violent_pct", "vacancy_rate", "median_income",
               "housing_cost_burden", "flood_zone_pct", "avg_high_temp_f",
               "avg_daily_precip_mm"]
ML_TARGET = "avg_assessed_value"
SPLIT_SEED = 42
TRAIN_PERCENT = 80

# Incident upload folders: up to this data month the folder is fixed, later
# it is the month after the data month.
MANIFEST_FIXED_FOLDER_UNTIL = (2024, 3)
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]
