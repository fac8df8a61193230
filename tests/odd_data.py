"""Small datasets sampled from a few boundary and invalid values, so ties and edge cases are common.

All rows, including the deliberately malformed timestamps and pages, are synthetic test data.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_dataset

Choices = Sequence | Callable[[], object]

INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-30 10:00:00",
    "31.11.2024 10:00",
    "1.10.2024 9:00",
]
CHANNELS = [
    "organic",
    "Organic",
    "ads",
    "ads",
    "ads ",
    'mail, "bulk"',
    "Öl\nbanner",
    None,
]
APP_EVENTS = [
    "tips_show",
    "tips_show",
    "tips_click",
    "map",
    "photos_show",
    "advert_open",
]
APP_EVENTS += [
    "search_1",
    "search_2",
    "Search_2",
    "contacts_show",
    "show_contacts",
    "a.b`c",
    None,
]


def write_edge_case_datasets(data_dir: Path, seed: int = 7) -> None:
    """Write all edge-case datasets to ``data_dir``, duplicating about 10% of the rows."""
    rng = random.Random(seed)

    def write_random_rows(name: str, num_rows: int, *columns: Choices) -> None:
        rows = [
            [c() if callable(c) else rng.choice(c) for c in columns]
            for _ in range(num_rows)
        ]
        write_dataset(data_dir, name, rows + rng.sample(rows, num_rows // 10))

    def make_timestamp_sampler(
        start: str, days: int, offset_seconds: Sequence[float]
    ) -> Callable[[], datetime]:
        start_time = datetime.fromisoformat(start)
        return lambda: start_time + timedelta(
            days=rng.randrange(days), seconds=rng.choice(offset_seconds)
        )

    def make_timestamp_string_sampler(
        timestamp_sampler: Callable[[], datetime], fmt: str
    ) -> Callable[[], str | None]:
        return lambda: (
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.05
            else timestamp_sampler().strftime(fmt)
        )

    user_ids = [0, -1, 2**62, *range(1, 120), *[7] * 60]
    timestamp_sampler = make_timestamp_sampler(
        "2025-03-22", 33, [0, 86399, *[72000, 72899] * 8, 72900]
    )
    actions = ["view", "view", "view", "like", "View", "share"]
    user_attributes = (
        [0, 1, None],
        [20, 21, None],
        ["iOS", "ios", None],
        ["organic", "ads", "Ads", None],
    )
    write_random_rows(
        "feed_actions", 2500, user_ids, timestamp_sampler, actions, *user_attributes
    )
    write_random_rows(
        "message_actions",
        900,
        user_ids,
        user_ids,
        make_timestamp_sampler("2025-03-20", 33, [0, 900, 72000]),
    )

    customer_ids = [None, 0, *range(1, 300), *[5] * 100]
    timestamp_sampler = make_timestamp_sampler("2024-12-15", 45, [0, 60, 43200, 86340])
    regions = ["United States", "UK", "France", "Österreich", None]
    visit_time_sampler = make_timestamp_string_sampler(
        timestamp_sampler, "%d.%m.%Y %H:%M"
    )
    write_random_rows(
        "visits",
        1500,
        customer_ids,
        regions,
        ["phone", "Phone", None],
        CHANNELS,
        visit_time_sampler,
        visit_time_sampler,
    )
    amounts = [0.0, 4.99, 12.5, None, math.nan]
    write_random_rows(
        "purchases",
        400,
        customer_ids,
        make_timestamp_string_sampler(timestamp_sampler, "%Y-%m-%d %H:%M:%S"),
        amounts,
    )
    write_random_rows(
        "ad_costs",
        300,
        make_timestamp_string_sampler(timestamp_sampler, "%Y-%m-%d"),
        CHANNELS[2:],
        amounts,
    )

    mobile_user_ids = [None, "", *(f"u{n}" for n in range(150)), *["u1"] * 60]
    offset_seconds = [0, 0.5, 1.5, 2.499999, 1800, 1800.5, 3601, 84600, 86399.5]
    timestamp_sampler = make_timestamp_string_sampler(
        make_timestamp_sampler("2025-05-22", 4, offset_seconds), "%Y-%m-%d %H:%M:%S.%f"
    )
    write_random_rows(
        "mobile_events", 3500, timestamp_sampler, APP_EVENTS, mobile_user_ids
    )
    write_random_rows(
        "mobile_sources", 300, mobile_user_ids, ["store", "store", "poster", None]
    )

    screens = [
        "home_view",
        "home_view",
        "offer_view",
        "cart_view",
        "payment_done",
        "tour",
        None,
    ]
    timestamp_sampler = make_timestamp_sampler("2025-06-09", 6, [0, 1, 86399])
    rows = []
    for device_id in rng.choices([None, *range(-3, 200)], k=1500):
        group = (
            246 + (device_id or 0) % 3
            if rng.random() < 0.97
            else rng.choice([246, 248, 0, None])
        )
        rows.append(
            [
                rng.choice(screens),
                device_id,
                timestamp_sampler() if rng.random() < 0.98 else None,
                group,
            ]
        )
    write_dataset(data_dir, "experiment_events", rows)

    sales = [0.0, 0.01, 0.1, 0.2, 0.3, 9.5, None, math.nan]
    write_random_rows(
        "games",
        600,
        ["A", "B, the sequel", None],
        ["PC", "XOne", "pc", "Z", "É", "Q1", "Q2", None],
        [2010.0, 2013.9, 2014.0, 2015.0, 2016.5, None, math.nan],
        ["Action", "Sports", "Quest", "a", "b", "c", "", None],
        *[sales] * 4,
        [55.0, 80.0, 91.0, None, math.nan],
        ["7.5", "8", "3.25", "0", "0.0", "tbd", "7,5", "-1", "1e1", "8\n", None],
        ["E", "M", None],
    )

    def make_float_choices(*values: float) -> list[float | None]:
        return [*map(float, values * 4), None, math.nan]

    flags = [True, False, None]
    localities = ["Вурзельград"] * 4 + [
        "посёлок А",
        "посёлок городского типа А",
        "Посёлок А",
        None,
    ]
    write_random_rows(
        "listings",
        1500,
        make_float_choices(9000),
        make_float_choices(0, 1.9),
        make_float_choices(2, 2.5, 2.55, 2.7, 4.5, 25, 27.5, 100),
        make_float_choices(0, 500, 1500, 2500, 999_999_000),
        make_float_choices(1, 30, 45, 1700, 2000),
        make_timestamp_string_sampler(
            make_timestamp_sampler("2023-12-20", 25, [0, 86399]), "%Y-%m-%dT%H:%M:%S"
        ),
        [0, 1, 2, 5, 9, 41, None],
        make_float_choices(1, 5, 9.7),
        flags,
        make_float_choices(6, 9.25),
        make_float_choices(12190, 1e6, 2.5e6, 4e6, 7e6, 29_999_999, 3e7),
        make_float_choices(18, 30.75),
        localities,
        flags,
        make_float_choices(0, 2),
        [None],
        make_float_choices(0, 1),
        make_float_choices(100, 700),
        [0, 1, 1, 1, 2, 6, 7, None],
        flags,
        make_float_choices(0, 31.25, 45, 75, 199.9, 200),
        [3, None],
    )

    pages = [
        (
            "https://jobs.example/search?p=1",
            "<a class=job-link href=https://jobs.example/job/1>",
        ),
        ("https://jobs.example/job/1", '<h1 class="job-title">Baker<![if'),
        ("https://jobs.example/job/1", None),
        (
            "https://maps.example/search/Mill 1 2",
            "<meta itemprop=image content='?center=1%2C2'>",
        ),
    ]
    fetched_at = datetime(2025, 7, 1)
    write_dataset(
        data_dir,
        "stored_pages",
        [(n, url, fetched_at, html) for n, (url, html) in enumerate(pages)],
    )
    write_random_rows("addresses", 10, ["Mill 1/2", "Mill 3", None], ["clinic", None])
