"""Declared schemas of the raw input datasets, before any cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from tallywell.functions import quote_identifier

Schema = Mapping[str, str]

SCHEMAS: dict[str, Schema] = {
    "feed_actions": {
        "user_id": "bigint",
        "time": "timestamp",
        "action": "string",
        "gender": "int",
        "age": "int",
        "os": "string",
        "source": "string",
    },
    "message_actions": {
        "user_id": "bigint",
        "receiver_id": "bigint",
        "time": "timestamp",
    },
    "visits": {
        "user_id": "bigint",
        "region": "string",
        "device": "string",
        "channel": "string",
        "session_start": "string",
        "session_end": "string",
    },
    "purchases": {"user_id": "bigint", "event_dt": "string", "revenue": "double"},
    "ad_costs": {"dt": "string", "channel": "string", "costs": "double"},
    "mobile_sources": {"user_id": "string", "source": "string"},
    "mobile_events": {
        "event_time": "string",
        "event_name": "string",
        "user_id": "string",
    },
    "experiment_events": {
        "event_name": "string",
        "device_id_hash": "bigint",
        "event_timestamp": "timestamp",
        "exp_id": "int",
    },
    "games": {
        "name": "string",
        "platform": "string",
        "year_of_release": "double",
        "genre": "string",
        "na_sales": "double",
        "eu_sales": "double",
        "jp_sales": "double",
        "other_sales": "double",
        "critic_score": "double",
        "user_score": "string",
        "rating": "string",
    },
    "listings": {
        "airports_nearest": "double",
        "balcony": "double",
        "ceiling_height": "double",
        "city_centers_nearest": "double",
        "days_exposition": "double",
        "first_day_exposition": "string",
        "floor": "int",
        "floors_total": "double",
        "is_apartment": "boolean",
        "kitchen_area": "double",
        "last_price": "double",
        "living_area": "double",
        "locality_name": "string",
        "open_plan": "boolean",
        "parks_around3000": "double",
        "parks_nearest": "double",
        "ponds_around3000": "double",
        "ponds_nearest": "double",
        "rooms": "int",
        "studio": "boolean",
        "total_area": "double",
        "total_images": "int",
    },
    "stored_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp",
        "html": "string",
    },
    "addresses": {"address": "string", "category": "string"},
}


def schema_to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )
