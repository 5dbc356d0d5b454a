"""Input tables as plain Python rows, and derived datasets shared across tests."""

import json
import struct
from collections import defaultdict
from collections.abc import Iterable
from functools import cache, cached_property
from io import BytesIO
from operator import itemgetter

import pyarrow.parquet as pq

from tests.support.geometry import (
    Jts,
    is_well_formed,
    normalise_geometry,
    extract_polygons,
    read_wkb,
)


def grouped(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def get_latest_records(
    rows: Iterable[dict], keys: list[str], order_by: list[str]
) -> dict:
    return {
        key: max(group, key=itemgetter(*order_by))
        for key, group in grouped(rows, *keys).items()
    }


def parse_payload(encoding: str | None, payload: bytes | None) -> dict | None:
    try:
        if encoding == "geojson" and payload:
            return json.loads(payload.decode())
        stream = BytesIO(payload if encoding == "wkb" else None)
        geometry = read_wkb(stream)
        return None if stream.read() else geometry
    except (LookupError, ValueError, struct.error):
        return None


def validate_record(record: dict) -> dict:
    geometry = parse_payload(record["payload_format"], record["payload"])
    geom = geometry and extract_polygons(geometry)
    rejection_checks = {
        "no_code": not record["commune_code"],
        "unreadable": not geometry,
        "wrong_srid": record["srid"] != 2154,
        "no_polygon": not geom,
        "bad_ring": not is_well_formed(geom),
    }
    status = next(
        (reason for reason, failed in rejection_checks.items() if failed), "accepted"
    )
    return {**record, "geometry": geometry, "geom": geom, "status": status}


def is_intact(content: bytes | None) -> bool:
    return (
        bool(content) and content.startswith(b"%PDF-") and content.endswith(b"%%EOF\n")
    )


def get_current_pages(file_log: list[dict], folders: list[dict]) -> list[dict]:
    folders_by_name = {folder["folder"]: folder for folder in folders}
    files = get_latest_records(
        file_log, ["folder", "file_name"], ["modified_at", "listing_id"]
    )
    return [
        {
            **file,
            **folders_by_name[folder],
            "perimeter_id": name[: folders_by_name[folder]["id_length"]],
        }
        for (folder, name), file in files.items()
        if folder in folders_by_name and name.endswith(".pdf")
    ]


class Tables:
    def __init__(self, data_dir: str, jts: Jts):
        self._data_dir, self._jts = data_dir, jts
        self.rows = cache(self._read)

    def _read(self, name: str) -> list[dict]:
        rows = pq.read_table(f"{self._data_dir}/{name}.parquet").to_pylist()
        return [
            row | {"geom": normalise_geometry(row["geom"])} if "geom" in row else row
            for row in rows
        ]

    def sound(self, name: str) -> list[dict]:
        return [
            row
            for row in self.rows(name)
            if row["srid"] == 2154 and is_well_formed(row["geom"])
        ]

    @cached_property
    def communes(self) -> dict[str, list]:
        return {row["commune_code"]: row["geom"] for row in self.sound("communes")}

    @cached_property
    def departments(self) -> dict[str, list]:
        return {
            row["department_code"]: row["geom"] for row in self.sound("departments")
        }

    def unions(self, column: str) -> dict[str, list]:
        return {
            code: self._jts.union([polygon for row in rows for polygon in row["geom"]])
            for code, rows in grouped(self.sound("communes"), column).items()
            if code is not None
        }

    @cached_property
    def commune_grid(self) -> list[dict]:
        return self._jts.grid(self.communes)

    @cached_property
    def deciding_changes(self) -> dict[str, dict]:
        valid_changes = [
            row
            for row in self.sound("commune_changes")
            if row["change_kind"] == "upsert"
        ]
        valid_changes += [
            row
            for row in self.rows("commune_changes")
            if row["change_kind"] == "delete"
        ]
        latest_changes = get_latest_records(
            valid_changes, ["commune_code"], ["effective_at", "change_id"]
        )
        latest_changes.pop(None, None)
        return latest_changes

    @cached_property
    def changed_grid(self) -> list[dict]:
        """The grid after applying all changes, with the ``change_id`` that produced each sheet."""
        latest_changes = self.deciding_changes
        upserted_outlines = {
            code: c["geom"]
            for code, c in latest_changes.items()
            if c["change_kind"] == "upsert"
        }
        unchanged_sheets = [
            sheet
            for sheet in self.commune_grid
            if sheet["perimeter_id"] not in latest_changes
        ]
        return [
            sheet
            | {
                "change_id": latest_changes.get(sheet["perimeter_id"], {}).get(
                    "change_id"
                )
            }
            for sheet in unchanged_sheets + self._jts.grid(upserted_outlines)
        ]

    @cached_property
    def records(self) -> list[dict]:
        records_by_id = {
            row["record_id"]: row for row in self.rows("feature_deliveries")
        }
        return [validate_record(record) for record in records_by_id.values()]

    @cached_property
    def accepted_records(self) -> list[dict]:
        return [record for record in self.records if record["status"] == "accepted"]

    @cached_property
    def pages(self) -> list[dict]:
        return get_current_pages(self.rows("page_files"), self.rows("export_folders"))
