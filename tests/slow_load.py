"""Pure-Python reference loader that processes records sequentially, using dictionaries keyed by natural keys."""

import re
from calendar import monthrange
from datetime import date
from hashlib import md5

from largada.functions.places import BRAZILIAN_STATES

FALLBACK = "Não informado"


def compute_slug_hash(slug):
    return md5(slug.strip().lower().encode()).hexdigest()


def load_sequentially(records, states=(), races=(), unique_state_names=True):
    """Return the normalized records with their load outcomes, and the final mapping of state codes to names."""
    state_names = {state["state_code"]: state["state_name"] for state in states}
    existing_hashes = {race["hash_slug"] for race in races}
    load_log = []
    for record in map(_normalize_record, records):
        state_code, distances = record["state_code"], record["items"]
        other_names = [name for code, name in state_names.items() if code != state_code]
        rejection_checks = {
            "missing_slug": not record["slug"],
            "duplicate": record["hash_slug"] in existing_hashes,
            "state_name_conflict": unique_state_names
            and state_code not in BRAZILIAN_STATES
            and FALLBACK in other_names,
            "city_too_long": len(record["city_name"]) > 150,
            "date_incomplete": None
            in (record["race_year"], record["race_month"], record["race_day"]),
            "date_invalid": record["race_date"] is None,
            "text_too_long": max(len(record["slug"]), len(record["race_name"])) > 255,
            "distance_check": any(not 0 < km < 2**15 for km, _ in distances),
            "finishers_check": any(
                not 0 <= (finishers or 0) < 2**31 for _, finishers in distances
            ),
            "nul_character": "\0"
            in record["slug"] + record["race_name"] + record["city_name"] + state_code,
        }
        outcome = next(
            (reason for reason, failed in rejection_checks.items() if failed),
            "inserted",
        )
        if outcome == "inserted":
            existing_hashes.add(record["hash_slug"])
            state_names[state_code] = BRAZILIAN_STATES.get(state_code, FALLBACK)
        load_log.append(record | {"outcome": outcome})
    return load_log, state_names


def get_inserted_records(load_log):
    return [record for record in load_log if record["outcome"] == "inserted"]


def _normalize_record(record):
    text_fields = {
        name: (record[name] or "").strip()
        for name in ("slug", "race_name", "city_name", "state_code")
    }
    year, month, day = (
        record[part] or 0 for part in ("race_year", "race_month", "race_day")
    )
    is_valid_date = (
        0 < year < 10_000 and 0 < month < 13 and 0 < day <= monthrange(year, month)[1]
    )
    raw_distances = [
        ((item["km"] or "").strip(), item["finishers"])
        for item in record["distances"] or []
        if item
    ]
    distances = [
        (int(km), finishers)
        for km, finishers in raw_distances
        if re.fullmatch("[+-]?[0-9]+", km)
    ]
    finisher_counts = [
        finishers for finishers in dict(distances).values() if finishers is not None
    ]
    return {
        **record,
        **text_fields,
        "hash_slug": (
            compute_slug_hash(text_fields["slug"]) if text_fields["slug"] else None
        ),
        "city_name": text_fields["city_name"] or FALLBACK,
        "state_code": (
            text_fields["state_code"].upper()
            if len(text_fields["state_code"].upper()) == 2
            else "NI"
        ),
        "race_date": date(year, month, day) if is_valid_date else None,
        "items": distances,
        "modality_count": len(dict(distances)),
        "finishers": sum(finisher_counts) if finisher_counts else None,
    }
