"""Explicit schemas for the input tables. The library never uses schema inference."""

PRICE_UPDATES = (
    "station_id bigint, nom string, id string, maj string, valeur string, "
    "file_date date, received_at timestamp_ntz"
)

STATION_SNAPSHOTS = (
    "station_id bigint, file_date date, latitude double, longitude double, cp string, pop string, "
    "adresse string, ville string, services array<string>"
)

LANDED_FILES = "path string, landed_at timestamp_ntz, content binary"

FACTS = (
    "fuel_type string, date date, average_price double, source_id bigint, "
    "trigger_date_time timestamp_ntz, execution_date_time timestamp_ntz"
)

BACKFILL_RUNS = (
    "source_id bigint, trigger_date_time timestamp_ntz, start_date_time timestamp_ntz, "
    "end_date_time timestamp_ntz, status string, nb_rows bigint, error_message string"
)

RUN_EVENTS = f"run_id string, seq int, {BACKFILL_RUNS}, error_type string"

INPUT_TABLES = {
    "price_updates": PRICE_UPDATES,
    "station_snapshots": STATION_SNAPSHOTS,
    "daily_archives": LANDED_FILES,
    "yearly_archives": LANDED_FILES,
    "daily_prices": FACTS,
    "run_events": RUN_EVENTS,
    "backfill_runs": BACKFILL_RUNS,
}
