"""Small hand-built inputs covering the edge rules of the feeds.

All names, codes and notices here are invented for the tests.
"""

from __future__ import annotations

import json
import os

# Three staged snapshots: two departure polls and one advisory poll.  They
# cover inner unnesting (a station without etd, an empty estimate list),
# lenient numbers ('1.5', ' 7 ', '', 'leaving'), missing fields, threshold
# boundaries (120, 121, 300, 301, negative) and a name with a comma and quotes.
EDGE_SNAPSHOTS = [
    {"ingested_at": "2024-03-04T23:55:00.250000+00:00", "feed_type": "etd", "payload": {"root": {"station": [
        {"name": "Alder", "abbr": "ALDR", "etd": [
            {"destination": "Harbor", "abbreviation": "HRBR", "estimate": [
                {"minutes": "Leaving", "delay": "0", "platform": "2", "direction": "North", "color": "GREEN", "length": "8"},
                {"minutes": "7", "delay": "120", "platform": "2", "direction": "North", "color": "GREEN", "length": "8"},
                {"minutes": "22", "delay": "121", "platform": "2", "direction": "North", "color": "GREEN", "length": "6"}]},
            {"destination": "Summit", "abbreviation": "SMMT", "estimate": [
                {"minutes": "3", "delay": "300", "platform": "1", "direction": "South", "color": "BLUE", "length": "10"},
                {"minutes": "18", "delay": "301", "platform": "1", "direction": "South", "color": "BLUE", "length": "10"}]}]},
        {"name": "Birch, \"Old\" Town", "abbr": "BRCH", "etd": [
            {"destination": "Harbor", "abbreviation": "HRBR", "estimate": [
                {"minutes": "1.5", "delay": "-16", "platform": "2", "direction": "North", "color": "GREEN", "length": " 7 "},
                {"minutes": "leaving", "platform": "2", "direction": "North", "color": "GREEN", "length": ""},
                {"minutes": "9", "delay": "301", "platform": "2", "direction": "North", "color": "RED", "length": "6"}]},
            {"destination": "Summit", "abbreviation": "SMMT", "estimate": [
                {"minutes": "12", "delay": "1", "platform": "1", "direction": "South", "length": "6"}]},
            {"destination": "Depot", "abbreviation": "DPOT", "estimate": []}]},
        {"name": "Cedar", "abbr": "CEDR"}]}}},
    {"ingested_at": "2024-03-05T00:00:00+00:00", "feed_type": "etd", "payload": {"root": {"station": [
        {"name": "Alder", "abbr": "ALDR", "etd": [
            {"destination": "Harbor", "abbreviation": "HRBR", "estimate": [
                {"minutes": "2", "delay": "60", "platform": "2", "direction": "North", "color": "RED", "length": "8"}]}]}]}}},
    {"ingested_at": "2024-03-05T00:00:01+00:00", "feed_type": "bsa", "payload": {"root": {
        "date": "03/04/2024", "time": "16:00:00 PM PST", "bsa": [
            {"@id": "101", "station": "ALDR", "type": "DELAY",
             "description": {"#cdata-section": "Track work at Alder. "}, "sms_text": {"#cdata-section": "Track work."},
             "posted": "Mon Mar 04 2024 01:15 PM PST", "expires": "Sun Nov 03 2024 01:30 AM PST"}]}}},
]

# Expected trips: (station_abbr, line_color, minutes, delay, cars, delay_minutes, is_delayed, category)
EDGE_TRIPS = [
    ("ALDR", "GREEN", 0, 0, 8, 0.0, "No", "On Time"),
    ("ALDR", "GREEN", 7, 120, 8, 2.0, "No", "Minor"),
    ("ALDR", "GREEN", 22, 121, 6, 2.02, "Yes", "Moderate"),
    ("ALDR", "BLUE", 3, 300, 10, 5.0, "Yes", "Moderate"),
    ("ALDR", "BLUE", 18, 301, 10, 5.02, "Yes", "Severe"),
    ("BRCH", "GREEN", 1, -16, 7, -0.27, "No", "Minor"),
    ("BRCH", "GREEN", None, None, None, None, "No", "Severe"),
    ("BRCH", "RED", 9, 301, 6, 5.02, "Yes", "Severe"),
    ("BRCH", None, 12, 1, 6, 0.02, "No", "Minor"),
    ("ALDR", "RED", 2, 60, 8, 1.0, "No", "Minor"),
]


def write_snapshot_files(folder: str, snapshots=EDGE_SNAPSHOTS) -> str:
    """Write each snapshot as one indented document, as the poller stages them."""
    for i, snap in enumerate(snapshots):
        day = snap["ingested_at"][:10]
        os.makedirs(os.path.join(folder, day), exist_ok=True)
        with open(os.path.join(folder, day, f"{snap['feed_type']}_{i:06d}.json"), "w",
                  encoding="utf-8") as fh:
            json.dump(snap, fh, indent=2)
    return folder
