"""Schemas, lane slots and lookup constants of the border wait-time feed.

Everything here is data: the fixed all-text schema of the XML feed, the seven
lane slots a port record is reshaped into, the 19 observation columns and the
zone-abbreviation lookup.  Operators import these instead of repeating them.
"""

from __future__ import annotations

from dataclasses import dataclass

# One lane element of the feed: four text leaves.
LANE_DDL = (
    "struct<update_time:string,operational_status:string,"
    "delay_minutes:string,lanes_open:string>"
)

# One <port> record.  Every leaf is text, as the feed sends it; declaring the
# schema keeps leading zeros in port numbers and never infers arrays.  The
# pedestrian automation leaf is misspelt in the feed itself and must stay so.
PORT_DDL = (
    "struct<"
    "port_number:string,border:string,port_name:string,crossing_name:string,"
    "hours:string,date:string,port_status:string,construction_notice:string,"
    "commercial_automation_type:string,passenger_automation_type:string,"
    "pedestrain_automation_type:string,"
    f"commercial_vehicle_lanes:struct<maximum_lanes:string,standard_lanes:{LANE_DDL},"
    f"FAST_lanes:{LANE_DDL}>,"
    f"passenger_vehicle_lanes:struct<maximum_lanes:string,standard_lanes:{LANE_DDL},"
    f"NEXUS_SENTRI_lanes:{LANE_DDL},ready_lanes:{LANE_DDL}>,"
    f"pedestrian_lanes:struct<maximum_lanes:string,standard_lanes:{LANE_DDL},"
    f"ready_lanes:{LANE_DDL}>"
    ">"
)

# A whole pull: the root element's direct <port> children, plus the text of a
# document the parser could not read.
REPORT_DDL = f"port array<{PORT_DDL}>, _corrupt_record string"

# Reader options: keep surrounding white space of leaves, never fail a job on a
# bad document.
XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# Record-level context columns, in observation order.
CONTEXT_COLUMNS = [
    "port_number", "border", "port_name", "crossing_name", "hours", "date",
    "port_status", "construction_notice",
]

# The 16 reshaped lane columns, then the three derived time columns: together
# the 19 observation columns, in the order the history table and extracts use.
LANE_COLUMNS = CONTEXT_COLUMNS + [
    "lane_type", "automation_type", "max_lanes", "update_time", "lane_subtype",
    "lanes_open", "operational_status", "delay_minutes",
]
TIME_COLUMNS = ["time", "time_zone", "time_mdt"]
OBSERVATION_COLUMNS = LANE_COLUMNS + TIME_COLUMNS

# Which pull and where in it: added to every lane row.
LINEAGE_COLUMNS = ["snapshot_ts", "port_ordinal"]

READING_FIELDS = ["update_time", "operational_status", "delay_minutes", "lanes_open"]


@dataclass(frozen=True)
class LaneSlot:
    """One of the seven lanes of a port record."""

    index: int
    lane_type: str
    lane_subtype: str
    group: str                     # lane group element of the record
    element: str                   # lane element inside the group
    automation_leaf: str | None    # record leaf with the automation type, standard slots only

    @property
    def is_standard(self) -> bool:
        return self.automation_leaf is not None


# The seven lane slots in output order, with the labels the history table uses.
LANE_SLOTS = [
    LaneSlot(0, "commercial", "standard", "commercial_vehicle_lanes", "standard_lanes", "commercial_automation_type"),
    LaneSlot(1, "passenger", "standard", "passenger_vehicle_lanes", "standard_lanes", "passenger_automation_type"),
    LaneSlot(2, "pedestrian", "standard", "pedestrian_lanes", "standard_lanes", "pedestrain_automation_type"),
    LaneSlot(3, "commercial", "FAST lanes", "commercial_vehicle_lanes", "FAST_lanes", None),
    LaneSlot(4, "passenger", "NEXUS SENTRI lane", "passenger_vehicle_lanes", "NEXUS_SENTRI_lanes", None),
    LaneSlot(5, "passenger", "ready_lanes", "passenger_vehicle_lanes", "ready_lanes", None),
    LaneSlot(6, "pedestrian", "ready_lanes", "pedestrian_lanes", "ready_lanes", None),
]
STANDARD_SLOTS = [s for s in LANE_SLOTS if s.is_standard]
SPECIAL_SLOTS = [s for s in LANE_SLOTS if not s.is_standard]

# US zone abbreviations the feed uses, and the region each one names.  The
# abbreviation picks the region only; the region's own rules pick the offset.
ZONE_REGIONS = {
    "EDT": "America/New_York",
    "EST": "America/New_York",
    "CDT": "America/Chicago",
    "CST": "America/Chicago",
    "MDT": "America/Denver",
    "MST": "America/Denver",
    "PDT": "America/Los_Angeles",
    "PST": "America/Los_Angeles",
}
MOUNTAIN_REGION = "America/Denver"

# Update-time text of a reading, such as 'At 2:00 pm MDT': clock and zone.
UPDATE_TIME_PATTERN = r"At (\d{1,2}:\d{2} (?:am|pm)) (\w{3})"

# The report keeps port numbers in this range (or missing ones).
PORT_NUMBER_RANGE = (10401, 535504)

# Lane statuses the feed reports instead of a reading.
STATUS_CLOSED = "Lanes Closed"
STATUS_NOT_APPLICABLE = "N/A"
STATUS_PENDING = "Update Pending"

# Columns of the stored state tables.
PORT_COLUMNS = ["id", "port_name", "border"]
GROUP_COLUMNS = ["id", "port_id", "crossing_name", "hours", "construction_notice", "operational_status"]
LANE_KEY_COLUMNS = ["port_id", "crossing_name", "lane_type", "lane_subtype"]
LANE_STATE_COLUMNS = LANE_KEY_COLUMNS + [
    "lanes_open", "delay_minutes", "max_lanes", "time", "time_zone", "update_time",
    "operational_status", "hours", "crossing_group_id", "construction_notice",
]
LEGACY_LANE_COLUMNS = LANE_KEY_COLUMNS + [
    "lanes_open", "delay_minutes", "max_lanes", "time", "time_zone", "update_time",
    "operational_status", "construction_notice",
]

# Columns the lane merges take from incoming readings, per target table.
LANE_MERGE_COLUMNS = [
    "lanes_open", "delay_minutes", "time", "time_zone", "max_lanes", "update_time",
    "operational_status", "hours", "crossing_group_id",
]
LEGACY_MERGE_COLUMNS = [
    "lanes_open", "delay_minutes", "time", "time_zone", "max_lanes", "update_time",
    "operational_status", "construction_notice",
]
# Merged counts become whole numbers after the merge.
COUNT_COLUMNS = ["lanes_open", "delay_minutes", "max_lanes"]
