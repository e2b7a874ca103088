"""Builders for small made-up feed documents used by the tests.

Every value here is invented for the tests.
"""

from xml.sax.saxutils import escape

READING_FIELDS = ("update_time", "operational_status", "delay_minutes", "lanes_open")


def lane(update_time="", status="", delay="", lanes_open="", tag="standard_lanes"):
    values = dict(zip(READING_FIELDS, (update_time, status, delay, lanes_open)))
    inner = "".join(f"<{k}>{escape(v)}</{k}>" for k, v in values.items() if v is not None)
    return f"<{tag}>{inner}</{tag}>"


def port(port_number="010401", border="Mexican Border", port_name="Alder Gate",
         crossing_name="North Bridge", hours="24 hrs/day", date="3/27/2025",
         port_status="Open", notice="", commercial=None, passenger=None, pedestrian=None,
         automation=("Manual", "Manual", "Manual"), max_lanes=("4", "6", "2")):
    def leaf(tag, value):
        return "" if value is None else f"<{tag}>{escape(value)}</{tag}>"

    commercial = commercial if commercial is not None else [lane("At 2:00 pm MDT", "delay", "10", "2"),
                                                           lane(tag="FAST_lanes")]
    passenger = passenger if passenger is not None else [lane("At 2:05 pm MDT", "delay", "30", "3"),
                                                        lane(tag="NEXUS_SENTRI_lanes"),
                                                        lane(tag="ready_lanes")]
    pedestrian = pedestrian if pedestrian is not None else [lane("At 1:55 pm MDT", "delay", "5", "1"),
                                                           lane(tag="ready_lanes")]
    return ("<port>" + leaf("port_number", port_number) + leaf("border", border)
            + leaf("port_name", port_name) + leaf("crossing_name", crossing_name)
            + leaf("hours", hours) + leaf("date", date) + leaf("port_status", port_status)
            + leaf("construction_notice", notice)
            + leaf("commercial_automation_type", automation[0])
            + leaf("passenger_automation_type", automation[1])
            + leaf("pedestrain_automation_type", automation[2])
            + "<commercial_vehicle_lanes>" + leaf("maximum_lanes", max_lanes[0]) + "".join(commercial)
            + "</commercial_vehicle_lanes>"
            + "<passenger_vehicle_lanes>" + leaf("maximum_lanes", max_lanes[1]) + "".join(passenger)
            + "</passenger_vehicle_lanes>"
            + "<pedestrian_lanes>" + leaf("maximum_lanes", max_lanes[2]) + "".join(pedestrian)
            + "</pedestrian_lanes>" + "</port>")


def report(*ports, root="wait_report"):
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<{root}><last_updated>x</last_updated>' + "".join(ports) + f"</{root}>"
