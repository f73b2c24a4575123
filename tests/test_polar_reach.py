"""Vehicles near a pole are close over many degrees of longitude."""

from __future__ import annotations

import datetime as dt
import json

from fleetlake.operators.telemetry import incident_nearby_vehicles
from fleetlake.sources.topic_log import ENVELOPE_SCHEMA


def test_vehicles_near_a_pole_are_found(spark):
    at = "2026-03-03T12:00:00"
    incident = {"id": "i", "deviceId": "A", "incidentId": "x", "incidentType": "Fire", "incidentStatus": "Active"}
    records = [("emergency_data", incident | {"timestamp": at, "location": [89.95, 0.0]})]
    records += [("vehicle_data", {"id": d, "deviceId": d, "timestamp": at, "location": [89.95, lon]}) for d, lon in (("B", 8.0), ("C", -8.0), ("D", 60.0))]
    # A report beside the pole reaches over it.
    records.append(("emergency_data", incident | {"id": "j", "timestamp": "2026-03-04T12:00:00", "location": [89.997, 0.0]}))
    records.append(("vehicle_data", {"id": "E", "deviceId": "E", "timestamp": "2026-03-04T12:00:00", "location": [89.998, 180.0]}))
    rows = [(t, 0, k, str(k).encode(), json.dumps(r).encode(), dt.datetime(2026, 3, 5)) for k, (t, r) in enumerate(records)]
    found = incident_nearby_vehicles(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).collect()
    assert {r.id: r.nearby_vehicles for r in found} == {"i": 2, "j": 1}
