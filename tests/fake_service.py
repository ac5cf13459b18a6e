"""Fake telemetry service for the CLI tests."""

import json
from datetime import UTC, timedelta


def fetch(request):
    device_id = request["cloud_device_id"]
    if device_id == "offline":
        return None
    if device_id == "garbled":
        return b'[{"serial": '
    timestamps = [
        request["start_date"].astimezone(UTC) + timedelta(minutes=minute)
        for minute in (0, 15, 30)
    ]
    readings = [
        {"serial": device_id, "timestamp": f"{ts:%Y-%m-%dT%H:%M:%SZ}", "mcpm1x0": 1500}
        for ts in timestamps
    ]
    return json.dumps([*readings, {**readings[0], "serial": None}]).encode()


def fetch_listing(request):
    metadata = {
        "friendlyName": "Pier 1",
        "is_indoor": False,
        "latitude": 9.5,
        "longitude": 19,
    }
    entry = {
        "device_id": "d1",
        "serial": "81431",
        "model": "8143",
        "metadata": metadata,
    }
    return (
        None
        if request["dev_email"].startswith("locked")
        else json.dumps([entry]).encode()
    )


def fetch_legacy(request):
    return f"Timestamp,PM1.0\nUTC,ug/m3\n{request['start_date'].astimezone(UTC):%m/%d/%Y %H:%M},5\n".encode()
